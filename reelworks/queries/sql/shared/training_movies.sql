-- uses: established_movies
SELECT * FROM established_movies WHERE status = 'Released'
