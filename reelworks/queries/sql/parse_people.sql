-- uses: current_details
SELECT id AS person_id, gender, name AS person_name, popularity, birthday, deathday, place_of_birth
FROM current_details
WHERE kind = 'person'
