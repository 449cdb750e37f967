-- uses: training_movies
SELECT director_id, actor_id, count(*) AS movies, sum(revenue) AS total_revenue, sum(budget) AS total_budget,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM (SELECT DISTINCT movie_id, person_id AS director_id FROM movie_people WHERE role_id = 2)
JOIN (SELECT DISTINCT movie_id, person_id AS actor_id FROM movie_people WHERE role_id = 1) USING (movie_id)
JOIN training_movies USING (movie_id)
WHERE director_id <> actor_id
GROUP BY director_id, actor_id
HAVING count(*) >= 2
