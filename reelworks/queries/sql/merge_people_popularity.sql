-- uses: established_movies, current_details
SELECT people.* REPLACE (if(answer.id IS NULL, people.popularity, answer.popularity) AS popularity),
       answer.id IS NOT NULL AS updated
FROM people
LEFT JOIN (
    SELECT * FROM current_details
    WHERE kind = 'person' AND id IN (SELECT person_id FROM movie_people JOIN established_movies USING (movie_id))
) AS answer ON answer.id = person_id
