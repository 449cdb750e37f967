-- uses: streamed_movies, keyed_link_entries, good_responses, list_entries, current_details, stored_keys
WITH ever_fetched AS (
    SELECT kind, id FROM current_details
    UNION
    SELECT 'genre', id FROM good_responses JOIN list_entries USING (seq) WHERE entity = 'genre_list' AND list = 'genres'
), links AS (
    SELECT link.*, fetched.id IS NOT NULL AS is_fetched, known.row_key IS NOT NULL AS is_known
    FROM keyed_link_entries AS link JOIN streamed_movies AS movie USING (movie_id)
    LEFT JOIN ever_fetched AS fetched ON fetched.kind = link.kind AND fetched.id = ref_id
    LEFT JOIN stored_keys AS known ON known.table_name = dimension_table AND known.row_key = ref_id::VARCHAR
    WHERE if(entity = 'movie', link.seq = movie.seq, is_first)
)
SELECT * FROM (
    SELECT 'movies' AS table_name, movie_id::VARCHAR AS row_key, 'inserted' AS outcome FROM streamed_movies
    UNION SELECT 'genres', id::VARCHAR, 'inserted' FROM ever_fetched WHERE kind = 'genre'
    UNION SELECT dimension_table, ref_id::VARCHAR, 'inserted' FROM links WHERE is_fetched
    UNION SELECT link_table, link_key, if(is_fetched OR is_known, 'inserted', 'pending') FROM links
) ANTI JOIN stored_keys USING (table_name, row_key)
