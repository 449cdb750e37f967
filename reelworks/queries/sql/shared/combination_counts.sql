-- uses: link_combinations
-- In how many of a movie's combinations each id stands.
SELECT movie_id, kind, id, count(*) AS combinations
FROM (UNPIVOT link_combinations ON genre_id, keyword_id, person_id, production_id INTO NAME kind VALUE id)
GROUP BY movie_id, kind, id
