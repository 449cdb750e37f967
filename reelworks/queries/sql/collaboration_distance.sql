-- uses: colleagues
WITH RECURSIVE reached (person_id, distance, via_person_id) USING KEY (person_id) AS (
    (SELECT person_id, 0, NULL::BIGINT FROM movie_people
     GROUP BY person_id ORDER BY count(DISTINCT movie_id) DESC, person_id LIMIT 1)
    UNION ALL
    SELECT colleague_id, min(distance) + 1, min(person_id)
    FROM reached JOIN colleagues USING (person_id)
    WHERE colleague_id NOT IN (SELECT person_id FROM recurring.reached)
    GROUP BY colleague_id
)
SELECT * FROM (SELECT DISTINCT person_id FROM movie_people) LEFT JOIN reached USING (person_id)
