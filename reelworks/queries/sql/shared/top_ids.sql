-- uses: combination_counts, training_movies
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY sum(combinations) DESC, id)::INTEGER AS rank,
       id, sum(combinations)::BIGINT AS weight
FROM combination_counts SEMI JOIN training_movies USING (movie_id)
GROUP BY kind, id
QUALIFY rank <= 50
