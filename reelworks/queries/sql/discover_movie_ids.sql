-- uses: discovered
SELECT movie_id, min(year(date_from))::INTEGER AS year
FROM discovered
WHERE country IS NULL AND year(date_from) BETWEEN 2026 AND 2036
GROUP BY movie_id
