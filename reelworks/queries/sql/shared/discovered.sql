-- uses: good_responses, list_entries
-- One row per movie listed on a good discover page.
SELECT seq, country, date_from, id AS movie_id
FROM good_responses JOIN list_entries USING (seq)
WHERE entity = 'discover' AND list = 'results'
