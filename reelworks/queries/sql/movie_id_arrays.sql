-- uses: movie_records
SELECT * FROM movie_records
