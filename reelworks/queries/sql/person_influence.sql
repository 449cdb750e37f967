WITH RECURSIVE credits AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS movies, count(*) OVER (PARTITION BY movie_id) AS crew,
           count(DISTINCT person_id) OVER () AS everyone
    FROM (SELECT DISTINCT movie_id, person_id FROM movie_people)
), scores AS (
    SELECT DISTINCT 0 AS iteration, person_id, movies, 1 / everyone AS score FROM credits
    UNION ALL
    SELECT iteration + 1, taker.person_id, taker.movies,
           0.15 / taker.everyone + 0.85 * sum(score / giver.movies / giver.crew)
    FROM scores JOIN credits AS giver USING (person_id) JOIN credits AS taker USING (movie_id)
    WHERE iteration < 20
    GROUP BY iteration, taker.person_id, taker.movies, taker.everyone
)
SELECT person_id, movies, score FROM scores WHERE iteration = 20
