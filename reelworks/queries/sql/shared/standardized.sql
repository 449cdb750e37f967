-- uses: training_movies
SELECT movie_id,
       coalesce((budget - avg(budget) OVER ()) / nullif(stddev_pop(budget) OVER (), 0), 0) AS budget,
       coalesce((runtime - avg(runtime) OVER ()) / nullif(stddev_pop(runtime) OVER (), 0), 0) AS runtime,
       coalesce((year - avg(year) OVER ()) / nullif(stddev_pop(year) OVER (), 0), 0) AS year,
       round(sin(2 * pi() * month(release_date) / 12), 9) AS month_sin,
       round(cos(2 * pi() * month(release_date) / 12), 9) AS month_cos
FROM (SELECT *, year(release_date) AS year FROM training_movies)
