-- uses: backfilled_rows
SELECT file_name, row_key, name AS person_name, outcome FROM backfilled_rows WHERE kind = 'person'
