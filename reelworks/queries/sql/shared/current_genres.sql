-- uses: good_responses, list_entries
SELECT id AS genre_id, name AS genre_name
FROM good_responses JOIN list_entries USING (seq)
WHERE entity = 'genre_list' AND is_current AND list = 'genres'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position) = 1
