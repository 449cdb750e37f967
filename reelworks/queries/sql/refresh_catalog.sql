-- uses: current_genres, current_details, established_movies, refreshed_movies
SELECT 'genres' AS table_name, genre_id AS id, 'inserted' AS outcome
FROM current_genres ANTI JOIN genres USING (genre_id)
UNION ALL
SELECT 'movies', movie_id,
       CASE WHEN applied_seq IS NULL THEN 'unanswered'
            WHEN (old.popularity, old.revenue, old.status, old.vote_average, old.vote_count, old.release_date)
                 IS DISTINCT FROM
                 (new.popularity, new.revenue, new.status, new.vote_average, new.vote_count, new.release_date)
            THEN 'changed' ELSE 'unchanged' END
FROM established_movies AS old JOIN refreshed_movies AS new USING (movie_id)
UNION ALL
SELECT 'people', person_id,
       CASE WHEN answer.id IS NULL THEN 'unanswered'
            WHEN answer.popularity IS DISTINCT FROM people.popularity THEN 'changed' ELSE 'unchanged' END
FROM people LEFT JOIN current_details AS answer ON kind = 'person' AND answer.id = person_id
WHERE person_id IN (
    SELECT person_id FROM movie_people JOIN refreshed_movies USING (movie_id)
    WHERE budget > 50000 AND revenue > 50000 AND vote_count > 100 AND release_date > DATE '2000-01-01'
)
