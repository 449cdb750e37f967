-- uses: good_responses
SELECT entity, request_id, seq, fetched_at, body, count(*) OVER (PARTITION BY entity, request_id) AS good_responses
FROM good_responses
WHERE entity NOT IN ('genre_list', 'discover')
QUALIFY is_current
