-- uses: stored_links, current_details, current_genres
SELECT movie_id, kind, ref_id, role_id, outcome,
       CASE WHEN outcome = 'released' THEN name END AS ref_name,
       CASE WHEN outcome = 'released' THEN fetched END AS ref_inserted
FROM (
    SELECT link.*, name, fetched,
           CASE WHEN NOT (link.kind = 'person' AND link.role_id BETWEEN 1 AND 4
                          OR link.kind IN ('genre', 'production', 'keyword') AND link.role_id = 0) THEN 'invalid'
                WHEN held.kind IS NOT NULL THEN 'stored'
                WHEN link.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'no_movie'
                WHEN fetched IS NOT NULL THEN 'released'
                ELSE 'waiting' END AS outcome
    FROM (SELECT DISTINCT * FROM quarantined_links) AS link
    LEFT JOIN (SELECT DISTINCT * FROM stored_links) AS held USING (kind, movie_id, ref_id, role_id)
    LEFT JOIN (
        SELECT * FROM (
            SELECT 'genre' AS kind, genre_id AS ref_id, genre_name AS name, false AS fetched FROM genres
            UNION ALL SELECT 'keyword', keyword_id, keyword_name, false FROM keywords
            UNION ALL SELECT 'person', person_id, person_name, false FROM people
            UNION ALL SELECT 'production', production_id, production_name, false FROM productions
            UNION ALL SELECT 'genre', genre_id, genre_name, true FROM current_genres
            UNION ALL SELECT kind, id, name, true FROM current_details
        )
        QUALIFY row_number() OVER (PARTITION BY kind, ref_id ORDER BY fetched) = 1
    ) AS known ON known.kind = link.kind AND known.ref_id = link.ref_id
)
