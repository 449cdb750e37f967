-- uses: csv_broken_keys
SELECT record_no, column_name, file_name, missing_id FROM csv_broken_keys
