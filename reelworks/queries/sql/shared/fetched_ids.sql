-- uses: current_details, current_genres
SELECT kind, id FROM current_details
UNION ALL
SELECT 'genre', genre_id FROM current_genres
