-- uses: discovered, current_movies, current_details, link_entries
WITH listed AS (
    SELECT * FROM current_movies
    WHERE movie_id IN (SELECT movie_id FROM discovered
                       WHERE country IS NULL AND date_from BETWEEN DATE '2025-10-01' AND DATE '2025-10-31')
), links AS (
    SELECT *, if(kind = 'person', 'actors', kind || 's') AS things
    FROM link_entries SEMI JOIN listed USING (movie_id)
    WHERE is_current AND (entity = 'movie' OR role_id = 1)
)
SELECT 'movies' AS dataset, movie_id::VARCHAR AS row_key, nullif(title, '') AS name FROM listed
UNION
SELECT 'movie_' || things, movie_id || '/' || ref_id, NULL FROM links
UNION
SELECT things, id::VARCHAR, nullif(name, '')
FROM links JOIN current_details AS details ON details.kind = links.kind AND id = ref_id
