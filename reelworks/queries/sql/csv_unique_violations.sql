-- uses: csv_fields
SELECT file_name, 'primary_key' AS rule, row_key AS value, count(*) AS records,
       count(DISTINCT [CASE types[i] WHEN 'w' THEN wholes[i]::VARCHAR WHEN 'n' THEN (numbers[i] + 0)::VARCHAR
                                     WHEN 'd' THEN days[i]::VARCHAR ELSE texts[i] END
                       FOR i IN range(1, len(texts) + 1)]) AS variants,
       min(record_no) AS first_record_no
FROM csv_fields
WHERE row_key IS NOT NULL AND file_name <> 'movies_old'
GROUP BY file_name, row_key
HAVING count(*) > 1
UNION ALL
SELECT file_name, 'unique_name', texts[2], count(*), count(DISTINCT row_key), min(record_no)
FROM csv_fields
WHERE row_key IS NOT NULL AND file_name IN ('genres', 'keywords', 'roles') AND texts[2] IS NOT NULL
GROUP BY file_name, texts[2]
HAVING count(DISTINCT row_key) > 1
