-- uses: good_responses, body_fields, discovered
WITH pages AS (
    SELECT page.seq, page_no, date_trunc('month', date_from)::DATE AS month,
           max(coalesce(whole, 1)) OVER (PARTITION BY month) AS expected
    FROM good_responses AS page LEFT JOIN body_fields AS found ON found.seq = page.seq AND field = 'total_pages'
    WHERE entity = 'discover' AND country IS NULL
)
SELECT month AS date_from, last_day(month) AS date_to, count(DISTINCT seq) AS pages, count(listed.movie_id) AS listed,
       count(DISTINCT listed.movie_id) AS distinct_ids,
       count(DISTINCT listed.movie_id) FILTER (movies.movie_id IS NULL) AS new_ids,
       greatest(coalesce(max(expected), 1), 0) - count(DISTINCT page_no) FILTER (page_no BETWEEN 1 AND expected)
           AS missing_pages
FROM (SELECT range::DATE AS month FROM range(DATE '2026-01-01', DATE '2037-01-01', INTERVAL 1 MONTH))
LEFT JOIN pages USING (month)
LEFT JOIN discovered AS listed USING (seq)
LEFT JOIN movies ON movies.movie_id = listed.movie_id
GROUP BY month
