-- uses: top_ids, combination_counts, refreshed_movies
SELECT kind, id, rank AS rank_before, rank_after,
       CASE WHEN rank IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
            WHEN rank = rank_after THEN 'same' ELSE 'moved' END AS change
FROM top_ids
FULL JOIN (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY sum(combinations) DESC, id)::INTEGER AS rank_after
    FROM combination_counts JOIN refreshed_movies USING (movie_id)
    WHERE budget > 50000 AND revenue > 50000 AND vote_count > 100 AND release_date > DATE '2000-01-01'
      AND status = 'Released'
    GROUP BY kind, id
    QUALIFY rank_after <= 50
) USING (kind, id)
