-- uses: movie_records
SELECT * FROM (
    SELECT query_text, min(movie_id) AS movie_id
    FROM (SELECT DISTINCT query_text, lower(query_text) AS wanted FROM user_calls WHERE route = 'predict')
    JOIN (SELECT movie_id, lower(title) AS folded FROM movies) ON contains(folded, wanted)
    GROUP BY query_text
) JOIN movie_records USING (movie_id)
