-- uses: good_responses, link_entries, link_kinds, stored_links
WITH fetched AS (SELECT kind, movie_id, ref_id, role_id FROM link_entries WHERE is_current)
SELECT link_table AS table_name, movie_id, ref_id, role_id, change
FROM (
    SELECT *, 'added' AS change FROM (SELECT * FROM fetched EXCEPT SELECT * FROM stored_links)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM stored_links EXCEPT SELECT * FROM fetched)
)
JOIN link_kinds USING (kind)
SEMI JOIN movies USING (movie_id)
SEMI JOIN good_responses ON entity = source_entity AND request_id = movie_id
