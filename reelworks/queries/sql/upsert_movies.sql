-- uses: current_movies
SELECT *, 'unchanged' AS action FROM movies ANTI JOIN current_movies USING (movie_id)
UNION ALL
SELECT * EXCLUDE (seq), 'inserted' FROM current_movies ANTI JOIN movies USING (movie_id) WHERE budget > 50000
UNION ALL
SELECT old.* REPLACE (new.popularity AS popularity, new.revenue AS revenue, new.status AS status,
                      new.vote_average AS vote_average, new.vote_count AS vote_count, new.release_date AS release_date),
       if((old.popularity, old.revenue, old.status, old.vote_average, old.vote_count, old.release_date)
          IS DISTINCT FROM
          (new.popularity, new.revenue, new.status, new.vote_average, new.vote_count, new.release_date),
          'updated', 'unchanged')
FROM movies AS old JOIN current_movies AS new ON new.movie_id = old.movie_id
