-- uses: movie_records
SELECT * FROM movie_records WHERE contains(lower(title), 'war') ORDER BY movie_id LIMIT 1
