-- uses: labels
SELECT target, count(label) AS n_samples, count(movie_id) - count(label) AS null_labels,
       count(label) - ceil(count(label) / 5)::BIGINT AS train_samples, ceil(count(label) / 5)::BIGINT AS test_samples,
       avg(label) AS target_mean, stddev_samp(label) AS target_std, min(label) AS target_min, max(label) AS target_max
FROM unnest(['revenue', 'popularity', 'vote_average']) AS targets (target) LEFT JOIN labels USING (target)
GROUP BY target
