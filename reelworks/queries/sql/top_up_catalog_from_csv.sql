-- uses: csv_fields, csv_broken_keys, stored_keys
SELECT *,
       if(record_no IN (SELECT record_no FROM csv_broken_keys ANTI JOIN stored_keys AS known
                            ON known.table_name = parent AND known.row_key = missing_id::VARCHAR),
          'orphan', 'inserted') AS outcome
FROM (
    SELECT file_name AS table_name, row_key, min(record_no) AS record_no
    FROM csv_fields
    WHERE row_key IS NOT NULL AND file_name <> 'movies_old'
    GROUP BY file_name, row_key
) ANTI JOIN stored_keys USING (table_name, row_key)
