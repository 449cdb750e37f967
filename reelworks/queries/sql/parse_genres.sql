-- uses: current_genres
SELECT * FROM current_genres
