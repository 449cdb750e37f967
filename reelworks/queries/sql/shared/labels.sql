-- uses: training_movies
SELECT *, 'revenue' AS target, revenue AS label FROM training_movies
UNION ALL SELECT *, 'popularity', popularity FROM training_movies
UNION ALL SELECT *, 'vote_average', vote_average FROM training_movies
