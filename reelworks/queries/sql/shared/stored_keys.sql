SELECT 'movies' AS table_name, movie_id::VARCHAR AS row_key FROM movies
UNION SELECT 'genres', genre_id::VARCHAR FROM genres
UNION SELECT 'productions', production_id::VARCHAR FROM productions
UNION SELECT 'people', person_id::VARCHAR FROM people
UNION SELECT 'keywords', keyword_id::VARCHAR FROM keywords
UNION SELECT 'roles', unnest(['1', '2', '3', '4'])
UNION SELECT 'movie_genres', concat_ws('/', movie_id, genre_id) FROM movie_genres
UNION SELECT 'movie_productions', concat_ws('/', movie_id, production_id) FROM movie_productions
UNION SELECT 'movie_people', concat_ws('/', movie_id, person_id, role_id) FROM movie_people
UNION SELECT 'movie_keywords', concat_ws('/', movie_id, keyword_id) FROM movie_keywords
