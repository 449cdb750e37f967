-- uses: csv_movies
SELECT * FROM csv_movies
