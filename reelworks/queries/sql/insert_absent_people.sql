-- uses: csv_fields
SELECT *, false AS inserted FROM people
UNION ALL
SELECT wholes[1], try_cast(wholes[2] AS INTEGER), texts[3], numbers[4], days[5], days[6], texts[7], true
FROM csv_fields ANTI JOIN people ON person_id = wholes[1]
WHERE file_name = 'people' AND row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY record_no) = 1
