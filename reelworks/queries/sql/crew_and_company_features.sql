-- uses: training_movies
SELECT movie_id,
       count(*) FILTER (role_id = 1) AS actors, count(*) FILTER (role_id = 2) AS directors,
       count(*) FILTER (role_id = 3) AS producers, count(*) FILTER (role_id = 4) AS writers,
       avg(people.popularity) FILTER (role_id = 1) AS actor_popularity,
       max(people.popularity) FILTER (role_id = 2) AS director_popularity,
       coalesce(any_value(origins), []) AS countries
FROM training_movies
LEFT JOIN movie_people USING (movie_id)
LEFT JOIN people USING (person_id)
LEFT JOIN (
    SELECT movie_id, list(DISTINCT origin_country ORDER BY origin_country) AS origins
    FROM movie_productions JOIN productions USING (production_id)
    WHERE origin_country <> ''
    GROUP BY movie_id
) USING (movie_id)
GROUP BY movie_id
