-- uses: movie_answers
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id)::INTEGER AS rank,
       movie_id, popularity, previous, gain
FROM (
    SELECT *, lag(popularity) OVER (PARTITION BY movie_id ORDER BY week_start) AS previous,
           round(popularity - previous, 4) AS gain
    FROM (
        SELECT movie_id, popularity, date_trunc('week', fetched_at)::DATE AS week_start
        FROM movie_answers
        WHERE popularity IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id, week_start ORDER BY fetched_at DESC, seq DESC) = 1
    )
)
WHERE gain > 0
QUALIFY rank <= 10
