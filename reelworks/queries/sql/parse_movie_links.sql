-- uses: link_entries
SELECT DISTINCT movie_id, kind, ref_id FROM link_entries WHERE is_current AND kind <> 'person'
