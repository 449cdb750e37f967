-- uses: csv_fields, csv_keys, link_kinds
-- The foreign keys of link records that no CSV record or standard role answers to.
SELECT * FROM (
    SELECT record_no, file_name, unnest(wholes) AS missing_id,
           unnest(['movie_id', kind || '_id', 'role_id']) AS column_name,
           unnest(['movies', dimension_table, 'roles']) AS parent
    FROM csv_fields JOIN link_kinds ON link_table = file_name
    WHERE row_key IS NOT NULL
) AS named
ANTI JOIN csv_keys ON csv_keys.file_name = parent AND row_key = missing_id::VARCHAR
WHERE missing_id IS NOT NULL AND NOT (parent = 'roles' AND missing_id BETWEEN 1 AND 4)
