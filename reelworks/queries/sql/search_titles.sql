SELECT movie_id, title FROM movies WHERE contains(lower(title), 'war')
