-- uses: established_movies, current_movies
SELECT old.* REPLACE (
           if(fresh.seq IS NULL, old.popularity, fresh.popularity) AS popularity,
           if(fresh.seq IS NULL, old.revenue, fresh.revenue) AS revenue,
           if(fresh.seq IS NULL, old.status, fresh.status) AS status,
           if(fresh.seq IS NULL, old.vote_average, fresh.vote_average) AS vote_average,
           if(fresh.seq IS NULL, old.vote_count, fresh.vote_count) AS vote_count,
           if(fresh.seq IS NULL, old.release_date, fresh.release_date) AS release_date),
       fresh.seq AS applied_seq
FROM movies AS old
LEFT JOIN (SELECT * FROM current_movies SEMI JOIN established_movies USING (movie_id)) AS fresh
    ON fresh.movie_id = old.movie_id
