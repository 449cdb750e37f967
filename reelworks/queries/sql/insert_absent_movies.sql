-- uses: movie_answers
SELECT *, false AS inserted FROM movies
UNION ALL
SELECT * EXCLUDE (seq, fetched_at, is_current), true
FROM movie_answers ANTI JOIN movies USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq) = 1
