-- uses: training_movies, standardized
SELECT feature, count(raw) AS movies, avg(raw) AS fitted_mean, stddev_pop(raw) AS fitted_std,
       avg(abs(trained - (raw - centre) / spread)) AS mean_gap, max(abs(trained - (raw - centre) / spread)) AS max_gap
FROM (VALUES ('budget', 50000000, 100000000), ('runtime', 110, 20), ('year', 2010, 10))
    AS fixed (feature, centre, spread)
LEFT JOIN (
    SELECT unnest(['budget', 'runtime', 'year']) AS feature,
           unnest([movie.budget, movie.runtime, year(release_date)]) AS raw,
           unnest([scaled.budget, scaled.runtime, scaled.year]) AS trained
    FROM training_movies AS movie JOIN standardized AS scaled USING (movie_id)
) USING (feature)
GROUP BY feature
