-- uses: link_features, training_movies
SELECT movie_id, unnest(['budget', 'runtime', 'year', 'month_sin', 'month_cos']) AS feature,
       unnest([coalesce(number, 0) FOR number IN [
           (budget - 50000000) / 100000000, (runtime - 110) / 20, (year(release_date) - 2010) / 10,
           round(sin(2 * pi() * month(release_date) / 12), 9), round(cos(2 * pi() * month(release_date) / 12), 9)
       ]]) AS value
FROM movies
UNION ALL
SELECT movie_id, 'lang_' || original_language, 1
FROM movies SEMI JOIN training_movies USING (original_language)
WHERE original_language <> ''
UNION ALL
SELECT movie_id, feature, 1 FROM link_features SEMI JOIN movies USING (movie_id)
