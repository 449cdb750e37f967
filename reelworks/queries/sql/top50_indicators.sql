-- uses: link_features, training_movies
SELECT movie_id, feature, 1 AS value FROM link_features SEMI JOIN training_movies USING (movie_id)
