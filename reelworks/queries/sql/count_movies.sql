SELECT count(*) AS count_movies FROM movies
