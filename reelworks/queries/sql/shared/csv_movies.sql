-- uses: csv_fields
SELECT record_no, wholes[1] AS movie_id, texts[2] AS title, texts[3] AS overview, texts[4] AS original_language,
       numbers[5] AS popularity, numbers[6] AS budget, texts[7] AS imdb_id, numbers[8] AS revenue,
       numbers[9] AS runtime, texts[10] AS status, numbers[11] AS vote_average,
       try_cast(wholes[12] AS INTEGER) AS vote_count, days[13] AS release_date
FROM csv_fields
WHERE file_name = 'movies' AND row_key IS NOT NULL
