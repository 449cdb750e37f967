-- Every movie with each combination of its links, spelled out.
SELECT * FROM (SELECT movie_id FROM movies)
LEFT JOIN movie_genres USING (movie_id)
LEFT JOIN movie_people USING (movie_id)
LEFT JOIN movie_productions USING (movie_id)
LEFT JOIN movie_keywords USING (movie_id)
