-- uses: movie_answers
SELECT movie_id, version, status, release_date, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY movie_id ORDER BY version) AS valid_to, count(*) AS responses
FROM (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY movie_id ORDER BY fetched_at, seq) AS version
    FROM (
        SELECT *, lag(seq) OVER history IS NULL OR status IS DISTINCT FROM lag(status) OVER history
                  OR release_date IS DISTINCT FROM lag(release_date) OVER history AS changed
        FROM movie_answers
        WINDOW history AS (PARTITION BY movie_id ORDER BY fetched_at, seq)
    )
)
GROUP BY movie_id, version, status, release_date
