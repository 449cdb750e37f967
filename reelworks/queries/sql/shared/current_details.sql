-- uses: good_responses, body_fields
-- The current answer about each person, company and keyword.
SELECT if(entity = 'company', 'production', entity) AS kind, request_id AS id,
       max(text) FILTER (field = 'name') AS name,
       max(text) FILTER (field = 'origin_country' AND entity = 'company') AS origin_country,
       try_cast(max(whole) FILTER (field = 'gender') AS INTEGER) AS gender,
       max(number) FILTER (field = 'popularity') AS popularity,
       max(day) FILTER (field = 'birthday') AS birthday,
       max(day) FILTER (field = 'deathday') AS deathday,
       max(text) FILTER (field = 'place_of_birth') AS place_of_birth
FROM good_responses LEFT JOIN body_fields USING (seq)
WHERE is_current AND entity IN ('person', 'company', 'keyword')
GROUP BY entity, request_id
