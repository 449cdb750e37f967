-- uses: good_responses
SELECT request_id AS movie_id,
       min(fetched_at) FILTER (entity = 'movie') AS details_at,
       min(fetched_at) FILTER (entity = 'credits') AS credits_at,
       min(fetched_at) FILTER (entity = 'movie_keywords') AS keywords_at,
       CASE WHEN count(DISTINCT entity) = 3 THEN greatest(details_at, credits_at, keywords_at) END AS ready_at
FROM good_responses
WHERE entity IN ('movie', 'credits', 'movie_keywords')
GROUP BY request_id
