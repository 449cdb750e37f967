-- uses: good_responses, discovered
SELECT page.country, date_trunc('month', page.date_from)::DATE AS month, count(DISTINCT seq) AS pages,
       count(movie_id) AS listed, count(DISTINCT movie_id) AS distinct_ids
FROM good_responses AS page LEFT JOIN discovered USING (seq)
WHERE entity = 'discover' AND page.country IS NOT NULL AND page.date_from IS NOT NULL
GROUP BY ALL
