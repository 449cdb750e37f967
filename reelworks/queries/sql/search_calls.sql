WITH searches AS (
    SELECT DISTINCT call_id, regexp_extract_all(lower(coalesce(query_text, '')), '[^ \t\r\n]+') AS words
    FROM user_calls
    WHERE route = 'search'
), matched AS (
    SELECT words, movie_id, title
    FROM (SELECT words, unnest(words) AS word FROM (SELECT DISTINCT words FROM searches))
    JOIN (SELECT movie_id, title, lower(title) AS folded FROM movies) ON contains(folded, word)
    GROUP BY words, movie_id, title
    HAVING count(*) = len(words)
)
SELECT call_id, if(len(words) = 0, 'invalid', 'ok') AS outcome, if(len(words) = 0, NULL, count(movie_id)) AS matches,
       min(movie_id) AS first_movie_id, min_by(title, movie_id) AS first_title
FROM searches LEFT JOIN matched USING (words)
GROUP BY call_id, words
