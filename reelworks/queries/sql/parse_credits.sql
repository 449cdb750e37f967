-- uses: link_entries
SELECT DISTINCT movie_id, ref_id AS person_id, role_id FROM link_entries WHERE is_current AND kind = 'person'
