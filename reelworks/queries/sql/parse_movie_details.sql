-- uses: movie_answers
SELECT * EXCLUDE (is_current) FROM movie_answers
