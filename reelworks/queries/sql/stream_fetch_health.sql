-- uses: responses
SELECT entity, fetched_at::DATE AS day, count(*) AS responses, count(reason) AS bad,
       count(reason) / count(*) AS bad_share
FROM responses
GROUP BY entity, day
