-- uses: kept_link_entries, fetched_ids, stored_keys
SELECT link.kind, ref_id AS id, count(DISTINCT movie_id) AS movies, known.row_key IS NOT NULL AS "stored",
       answered.id IS NOT NULL AS fetched
FROM kept_link_entries AS link
LEFT JOIN fetched_ids AS answered ON answered.kind = link.kind AND answered.id = ref_id
LEFT JOIN stored_keys AS known ON known.table_name = dimension_table AND known.row_key = ref_id::VARCHAR
GROUP BY ALL
