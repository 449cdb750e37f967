-- uses: responses
SELECT entity, request_id, count(*) AS failures, max(fetched_at) AS last_failed_at, last_good_at
FROM (
    SELECT *,
           max(fetched_at) FILTER (reason IS NULL) OVER (PARTITION BY entity, request_id) AS last_good_at,
           bool_or(reason IS NULL) OVER (PARTITION BY entity, request_id ORDER BY fetched_at DESC, seq DESC) AS mended
    FROM responses
    WHERE request_id IS NOT NULL AND entity NOT IN ('genre_list', 'discover')
)
WHERE NOT mended
GROUP BY entity, request_id, last_good_at
