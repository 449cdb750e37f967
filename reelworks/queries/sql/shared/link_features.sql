-- uses: stored_links, top_ids
SELECT DISTINCT movie_id, top.kind, id, top.kind || '_' || id AS feature
FROM stored_links AS link JOIN top_ids AS top ON top.kind = link.kind || '_id' AND id = ref_id
