-- uses: training_movies
SELECT genre_id, year(release_date)::INTEGER AS year, genre_name, count(*) AS movies, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue, median(revenue / budget) AS median_return,
       sum(vote_average * vote_count) / sum(vote_count) FILTER (vote_average IS NOT NULL) AS rating
FROM training_movies JOIN (SELECT DISTINCT * FROM movie_genres) USING (movie_id) LEFT JOIN genres USING (genre_id)
GROUP BY ALL
