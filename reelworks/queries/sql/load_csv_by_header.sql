-- uses: csv_fields, csv_movies
SELECT * EXCLUDE (record_no)
FROM (
    SELECT *, 'movies' AS source_file FROM csv_movies
    UNION ALL BY NAME
    SELECT record_no, wholes[1] AS movie_id, texts[2] AS imdb_id, texts[3] AS title, days[5] AS release_date,
           numbers[6] AS budget, numbers[7] AS runtime, file_name AS source_file
    FROM csv_fields
    WHERE file_name = 'movies_old' AND row_key IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY source_file = 'movies', record_no) = 1
