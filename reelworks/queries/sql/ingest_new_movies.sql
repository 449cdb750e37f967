-- uses: ingested_rows
SELECT table_name, row_key, outcome FROM ingested_rows
