-- uses: link_features, training_movies
SELECT (row_number() OVER (ORDER BY section, name, id) - 1)::INTEGER AS position, feature, movies
FROM (
    SELECT 1 AS section, '' AS name, unnest(range(5)) AS id,
           unnest(['budget', 'runtime', 'year', 'month_sin', 'month_cos']) AS feature, count(*) AS movies
    FROM training_movies
    UNION ALL
    SELECT 2, original_language, 0, 'lang_' || original_language, count(*)
    FROM training_movies WHERE original_language IS NOT NULL GROUP BY original_language
    UNION ALL
    SELECT 3, kind, id, feature, count(*)
    FROM link_features SEMI JOIN training_movies USING (movie_id) GROUP BY kind, id, feature
)
