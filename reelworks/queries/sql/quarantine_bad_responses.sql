-- uses: responses
SELECT seq, entity, request_id, fetched_at, body, reason FROM responses WHERE reason IS NOT NULL
