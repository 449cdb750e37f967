-- The pairs of people who share a movie, each person with themselves too.
SELECT DISTINCT one.person_id, other.person_id AS colleague_id
FROM movie_people AS one JOIN movie_people AS other USING (movie_id)
