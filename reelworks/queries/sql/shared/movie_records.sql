-- uses: stored_links
SELECT movie_id, title, budget, runtime, release_date, original_language,
       coalesce(list(DISTINCT ref_id ORDER BY ref_id) FILTER (kind = 'genre'), []) AS genres,
       coalesce(list(DISTINCT ref_id ORDER BY ref_id) FILTER (kind = 'person'), []) AS actors,
       coalesce(list(DISTINCT ref_id ORDER BY ref_id) FILTER (kind = 'keyword'), []) AS keywords,
       coalesce(list(DISTINCT ref_id ORDER BY ref_id) FILTER (kind = 'production'), []) AS productions
FROM movies LEFT JOIN stored_links USING (movie_id)
GROUP BY ALL
