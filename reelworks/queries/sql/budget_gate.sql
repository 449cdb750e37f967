-- uses: gated_movies
SELECT * FROM gated_movies
