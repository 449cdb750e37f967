-- uses: csv_fields, csv_keys, csv_movies, keyed_link_entries, link_kinds, current_details
WITH fetched_links AS (SELECT * FROM keyed_link_entries SEMI JOIN csv_movies USING (movie_id) WHERE is_current)
SELECT * FROM (
    SELECT kind, link_table AS file_name, link_key AS row_key, NULL AS name, 'appended' AS outcome FROM fetched_links
    UNION
    SELECT kind, dimension_table, id::VARCHAR, name, if(details.id IS NULL, 'unresolved', 'appended')
    FROM (
        SELECT kind, dimension_table, ref_id AS id FROM fetched_links
        UNION
        SELECT kind, dimension_table, wholes[2]
        FROM csv_fields JOIN link_kinds ON link_table = file_name
        WHERE row_key IS NOT NULL
    ) LEFT JOIN current_details AS details USING (kind, id)
) ANTI JOIN csv_keys USING (file_name, row_key)
