-- uses: discovered, current_movies
SELECT movie_id, year,
       CASE WHEN seq IS NOT NULL THEN coalesce(budget, 0) END AS budget,
       CASE WHEN seq IS NULL THEN 'failed' WHEN budget > 50000 THEN 'kept' ELSE 'low_budget' END AS outcome
FROM (
    SELECT movie_id, min(year(date_from))::INTEGER AS year
    FROM discovered ANTI JOIN movies USING (movie_id)
    WHERE country IS NULL AND year(date_from) BETWEEN 2026 AND 2036
    GROUP BY movie_id
) LEFT JOIN current_movies USING (movie_id)
