-- uses: colleagues
WITH RECURSIVE lowest (person_id, component_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM movie_people
    UNION ALL
    SELECT colleague_id, min(lowest.component_id)
    FROM lowest JOIN colleagues USING (person_id) JOIN recurring.lowest AS known ON known.person_id = colleague_id
    WHERE lowest.component_id < known.component_id
    GROUP BY colleague_id
)
SELECT person_id, component_id, component_people, component_movies
FROM lowest
JOIN (
    SELECT component_id, count(DISTINCT person_id) AS component_people, count(DISTINCT movie_id) AS component_movies
    FROM lowest JOIN movie_people USING (person_id)
    GROUP BY component_id
) USING (component_id)
