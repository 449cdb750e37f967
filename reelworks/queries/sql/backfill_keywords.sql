-- uses: backfilled_rows
SELECT file_name, row_key, name AS keyword_name, outcome FROM backfilled_rows WHERE kind = 'keyword'
