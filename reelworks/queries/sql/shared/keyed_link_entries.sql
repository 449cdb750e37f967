-- uses: link_entries, link_kinds
SELECT *, concat_ws('/', movie_id, ref_id, nullif(role_id, 0)) AS link_key
FROM link_entries JOIN link_kinds USING (kind)
