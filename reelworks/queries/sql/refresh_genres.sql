-- uses: current_genres
SELECT *, false AS inserted FROM genres
UNION ALL
SELECT *, true FROM current_genres ANTI JOIN genres USING (genre_id)
