-- uses: csv_fields
SELECT DISTINCT file_name, row_key FROM csv_fields WHERE row_key IS NOT NULL
