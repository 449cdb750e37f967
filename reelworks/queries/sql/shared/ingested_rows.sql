-- uses: gated_movies, kept_link_entries, current_genres, fetched_ids, stored_keys
SELECT * FROM (
    SELECT 'movies' AS table_name, movie_id::VARCHAR AS row_key, 'inserted' AS outcome, year
    FROM gated_movies WHERE outcome = 'kept'
    UNION
    SELECT 'genres', genre_id::VARCHAR, 'inserted', NULL FROM current_genres
    UNION
    SELECT dimension_table, ref_id::VARCHAR, 'inserted', min(year)
    FROM kept_link_entries
    WHERE kind <> 'genre' AND (kind, ref_id) IN (SELECT kind, id FROM fetched_ids)
    GROUP BY dimension_table, ref_id
    UNION
    SELECT link_table, link_key, if(fetched.id IS NULL AND known.row_key IS NULL, 'quarantined', 'inserted'), year
    FROM kept_link_entries AS link
    LEFT JOIN fetched_ids AS fetched ON fetched.kind = link.kind AND fetched.id = ref_id
    LEFT JOIN stored_keys AS known ON known.table_name = dimension_table AND known.row_key = ref_id::VARCHAR
) ANTI JOIN stored_keys USING (table_name, row_key)
