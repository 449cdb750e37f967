-- uses: top_ids
SELECT * FROM top_ids
