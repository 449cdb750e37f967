-- uses: training_movies
SELECT coalesce(year(release_date), 0)::INTEGER AS year, count(*) AS movies,
       count(*) FILTER (revenue IS NULL OR revenue = 0) AS no_revenue,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_genres)) AS no_genres,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_people)) AS no_people,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_productions)) AS no_productions,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_keywords)) AS no_keywords,
       count(*) FILTER (movie_id IN (SELECT movie_id FROM training_movies)) AS trainable
FROM movies
GROUP BY 1
