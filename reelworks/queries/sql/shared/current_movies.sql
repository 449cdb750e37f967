-- uses: movie_answers
SELECT * EXCLUDE (fetched_at, is_current) FROM movie_answers WHERE is_current
