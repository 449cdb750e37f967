-- uses: good_responses, gated_movies, kept_link_entries, stored_keys
SELECT * FROM (
    SELECT 'movie' AS entity, movie_id AS request_id FROM gated_movies
    UNION
    SELECT unnest(['credits', 'movie_keywords']), movie_id FROM gated_movies WHERE outcome = 'kept'
    UNION
    SELECT if(kind = 'production', 'company', kind), ref_id
    FROM kept_link_entries ANTI JOIN stored_keys ON table_name = dimension_table AND row_key = ref_id::VARCHAR
    WHERE kind <> 'genre'
) ANTI JOIN good_responses USING (entity, request_id)
