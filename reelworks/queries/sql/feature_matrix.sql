-- uses: standardized, link_features, training_movies
SELECT * FROM (UNPIVOT standardized ON budget, runtime, year, month_sin, month_cos INTO NAME feature VALUE value)
UNION ALL
SELECT movie_id, 'lang_' || original_language, 1 FROM training_movies WHERE original_language IS NOT NULL
UNION ALL
SELECT movie_id, feature, 1 FROM link_features SEMI JOIN training_movies USING (movie_id)
