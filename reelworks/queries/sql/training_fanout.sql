-- uses: training_movies, link_combinations
SELECT movie_id, title, release_date, runtime, original_language, budget, revenue AS target, genre_id, person_id,
       people.popularity AS person_popularity, role_id, production_id, origin_country AS production_country, keyword_id
FROM training_movies
JOIN link_combinations USING (movie_id)
LEFT JOIN people USING (person_id)
LEFT JOIN productions USING (production_id)
