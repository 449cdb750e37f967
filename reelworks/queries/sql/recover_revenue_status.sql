-- uses: current_movies
SELECT old.movie_id, old.budget, if(seq IS NULL, old.revenue, fresh.revenue) AS revenue,
       if(seq IS NULL, old.status, fresh.status) AS status, seq IS NOT NULL AS recovered
FROM movies AS old LEFT JOIN current_movies AS fresh ON fresh.movie_id = if(old.budget > 50000, old.movie_id, NULL)
