-- uses: good_responses, body_fields
SELECT seq, fetched_at, is_current, request_id AS movie_id,
       max(text) FILTER (field = 'title') AS title,
       max(text) FILTER (field = 'overview') AS overview,
       max(text) FILTER (field = 'original_language') AS original_language,
       max(number) FILTER (field = 'popularity') AS popularity,
       max(number) FILTER (field = 'budget') AS budget,
       max(text) FILTER (field = 'imdb_id') AS imdb_id,
       max(number) FILTER (field = 'revenue') AS revenue,
       max(number) FILTER (field = 'runtime') AS runtime,
       max(text) FILTER (field = 'status') AS status,
       max(number) FILTER (field = 'vote_average') AS vote_average,
       try_cast(max(whole) FILTER (field = 'vote_count') AS INTEGER) AS vote_count,
       max(day) FILTER (field = 'release_date') AS release_date
FROM good_responses LEFT JOIN body_fields USING (seq)
WHERE entity = 'movie'
GROUP BY seq, fetched_at, is_current, request_id
