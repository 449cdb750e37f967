-- uses: training_movies
SELECT movie_id, person_id, role_id, count(*) OVER earlier AS prior_movies, avg(revenue) OVER earlier AS prior_revenue,
       avg(vote_average) OVER earlier AS prior_rating,
       (release_date - max(release_date) OVER earlier)::INTEGER AS days_since_last
FROM (SELECT DISTINCT * FROM movie_people) JOIN training_movies USING (movie_id)
WINDOW earlier AS (
    PARTITION BY person_id, role_id ORDER BY release_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
