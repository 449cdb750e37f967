-- uses: movie_answers
SELECT movie_id, * EXCLUDE (movie_id, fetched_at, is_current)
FROM movie_answers ANTI JOIN movies USING (movie_id)
WHERE budget > 50000
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq) = 1
