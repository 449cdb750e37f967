SELECT row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id)::INTEGER AS rank,
       movie_id, title AS movie_title, popularity, budget, status, release_date
FROM movies
WHERE ends_with(status, 'Production')
QUALIFY rank <= 10
