-- uses: csv_fields, csv_broken_keys
SELECT table_name, count(outcome) AS records,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'orphan') AS orphan,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       loaded + if(table_name = 'roles', 4, 0) AS table_rows
FROM unnest(['movies', 'genres', 'productions', 'people', 'keywords', 'roles',
             'movie_genres', 'movie_productions', 'movie_people', 'movie_keywords']) AS wanted (table_name)
LEFT JOIN (
    SELECT file_name,
           CASE WHEN row_key IS NULL THEN 'malformed'
                WHEN file_name = 'roles' AND wholes[1] BETWEEN 1 AND 4 THEN 'duplicate'
                WHEN record_no > min(record_no) OVER (PARTITION BY file_name, row_key) THEN 'duplicate'
                WHEN record_no IN (SELECT record_no FROM csv_broken_keys) THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM csv_fields
) ON file_name = table_name
GROUP BY table_name
