-- uses: stored_links, link_kinds, stored_keys
SELECT link_table AS table_name, link_key AS row_key, column_name, missing_id
FROM (
    SELECT link_table, concat_ws('/', movie_id, ref_id, if(kind = 'person', role_id, NULL)) AS link_key,
           unnest(['movie_id', kind || '_id', 'role_id']) AS column_name,
           unnest(['movies', dimension_table, 'roles']) AS parent,
           unnest([movie_id, ref_id, if(kind = 'person', role_id, NULL)]) AS missing_id
    FROM stored_links JOIN link_kinds USING (kind)
)
ANTI JOIN stored_keys AS known ON known.table_name = parent AND known.row_key = missing_id::VARCHAR
WHERE missing_id IS NOT NULL
