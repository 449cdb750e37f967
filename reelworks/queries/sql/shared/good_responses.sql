-- uses: responses
SELECT *,
       row_number() OVER (PARTITION BY entity, asked_for ORDER BY fetched_at DESC, seq DESC) = 1 AS is_current,
       row_number() OVER (PARTITION BY entity, asked_for ORDER BY seq) = 1 AS is_first
FROM (SELECT *, CASE WHEN entity <> 'genre_list' THEN request_id END AS asked_for FROM responses WHERE reason IS NULL)
