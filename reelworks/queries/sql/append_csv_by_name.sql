-- uses: csv_fields, csv_movies
SELECT wholes[1] AS movie_id, texts[2] AS imdb_id, texts[3] AS title, texts[4] AS tagline, days[5] AS release_date,
       numbers[6] AS budget, numbers[7] AS runtime
FROM csv_fields
WHERE file_name = 'movies_old' AND row_key IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (record_no) FROM csv_movies
