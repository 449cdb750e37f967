-- uses: labels
SELECT target, count(label) AS samples, any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - sum(miss * miss) / nullif(var_pop(label) * count(label), 0) AS r2
FROM unnest(['revenue', 'popularity', 'vote_average']) AS targets (target)
LEFT JOIN (
    SELECT target, label,
           coalesce(covar_pop(label, budget) OVER same / nullif(var_pop(budget) OVER same, 0), 0) AS slope,
           avg(label) OVER same - slope * avg(budget) OVER same AS intercept,
           label - intercept - slope * budget AS miss
    FROM labels
    WHERE label IS NOT NULL
    WINDOW same AS (PARTITION BY target)
) USING (target)
GROUP BY target
