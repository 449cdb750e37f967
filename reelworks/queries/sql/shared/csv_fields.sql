-- Each record that is not a header, with its fields read in every type. row_key is null unless it is well-formed.
SELECT record_no, file_name, layout.types, texts, wholes, numbers, days,
       CASE WHEN len(texts) = length(layout.types) AND list_count(wholes[:key_fields]) = key_fields
            THEN array_to_string(wholes[:key_fields], '/') END AS row_key
FROM (
    SELECT *,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
           [try_cast(regexp_extract(t, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) FOR t IN texts] AS wholes,
           [try_cast(regexp_extract(t, '^[0-9.eE+-]+$') AS DOUBLE) FOR t IN texts] AS numbers,
           [try_cast(regexp_extract(t, '^\d{4}-\d{2}-\d{2}$') AS DATE) FOR t IN texts] AS days
    FROM csv_records
)
JOIN (VALUES
    ('movies', 1, 'wtttnntnntnwd', 'movie_id,title,overview,original_language,popularity,budget,imdb_id,revenue,'
                                   || 'runtime,status,vote_average,vote_count,release_date'),
    ('movies_old', 1, 'wtttdnn', 'movie_id,imdb_id,title,tagline,release_date,budget,runtime'),
    ('genres', 1, 'wt', 'genre_id,genre_name'),
    ('productions', 1, 'wtt', 'production_id,production_name,origin_country'),
    ('people', 1, 'wwtnddt', 'person_id,gender,person_name,popularity,birthday,deathday,place_of_birth'),
    ('keywords', 1, 'wt', 'keyword_id,keyword_name'),
    ('roles', 1, 'wt', 'role_id,role_name'),
    ('movie_genres', 2, 'ww', 'movie_id,genre_id'),
    ('movie_productions', 2, 'ww', 'movie_id,production_id'),
    ('movie_people', 3, 'www', 'movie_id,person_id,role_id'),
    ('movie_keywords', 2, 'ww', 'movie_id,keyword_id')
    -- The types of the fields: w for a whole number, n for any number, d for a day and t for text.
) AS layout (file_name, key_fields, types, header) USING (file_name)
WHERE record_text NOT IN (header, chr(65279) || header)
