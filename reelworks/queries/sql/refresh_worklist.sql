-- uses: established_movies
SELECT 'movie' AS entity, movie_id AS id FROM established_movies
UNION
SELECT 'person', person_id FROM movie_people JOIN established_movies USING (movie_id)
