-- uses: streamed_movies
SELECT * FROM streamed_movies
