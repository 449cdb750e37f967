-- Each response once, with its parsed body and the reason why it is bad, if it is.
SELECT *,
       CASE WHEN body IS NULL OR NOT regexp_matches(body, '[^ \t\r\n]') THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_extract(doc, '$.success')::VARCHAR = 'false' THEN 'error'
            WHEN request_id IS NULL AND entity NOT IN ('genre_list', 'discover') THEN 'no_id'
       END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
