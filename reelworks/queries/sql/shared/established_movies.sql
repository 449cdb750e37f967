SELECT * FROM movies WHERE budget > 50000 AND revenue > 50000 AND vote_count > 100 AND release_date > DATE '2000-01-01'
