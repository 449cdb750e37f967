-- uses: discovered, current_movies, current_genres, fetched_ids, keyed_link_entries, csv_keys, csv_movies
WITH kept AS (
    SELECT movie_id FROM current_movies ANTI JOIN csv_movies USING (movie_id)
    WHERE budget > 50000
      AND movie_id IN (SELECT movie_id FROM discovered WHERE country IS NULL AND year(date_from) = 2026)
), links AS (
    SELECT link.*, fetched.id IS NOT NULL AS is_fetched, known.row_key IS NOT NULL AS is_known
    FROM keyed_link_entries AS link JOIN kept USING (movie_id)
    LEFT JOIN fetched_ids AS fetched ON fetched.kind = link.kind AND fetched.id = ref_id
    LEFT JOIN csv_keys AS known ON known.file_name = dimension_table AND known.row_key = ref_id::VARCHAR
    WHERE is_current
), outcomes AS (
    SELECT * FROM (
        SELECT 'movies' AS file_name, movie_id::VARCHAR AS row_key, 'appended' AS outcome FROM kept
        UNION SELECT 'genres', genre_id::VARCHAR, 'appended' FROM current_genres
        UNION SELECT dimension_table, ref_id::VARCHAR, 'appended' FROM links WHERE is_fetched
        UNION SELECT link_table, link_key, if(is_fetched OR is_known, 'appended', 'quarantined') FROM links
    ) ANTI JOIN csv_keys USING (file_name, row_key)
    UNION ALL
    SELECT *, 'before' FROM csv_keys
)
SELECT file_name,
       count(*) FILTER (outcome = 'before') AS keys_before,
       count(*) FILTER (outcome = 'appended') AS appended,
       count(*) FILTER (outcome = 'quarantined') AS quarantined,
       keys_before + appended AS keys_after
FROM unnest(['movies', 'genres', 'productions', 'people', 'keywords',
             'movie_genres', 'movie_productions', 'movie_people', 'movie_keywords']) AS wanted (file_name)
LEFT JOIN outcomes USING (file_name)
GROUP BY file_name
