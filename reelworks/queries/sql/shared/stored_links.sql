SELECT 'genre' AS kind, movie_id, genre_id AS ref_id, 0::BIGINT AS role_id FROM movie_genres
UNION ALL SELECT 'keyword', movie_id, keyword_id, 0 FROM movie_keywords
UNION ALL SELECT 'person', movie_id, person_id, role_id FROM movie_people
UNION ALL SELECT 'production', movie_id, production_id, 0 FROM movie_productions
