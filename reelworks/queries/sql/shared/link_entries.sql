-- uses: good_responses, list_entries
-- One row per entry of a good response that links its movie to something.
SELECT * FROM (
    SELECT seq, entity, is_current, is_first, request_id AS movie_id, id AS ref_id, billing,
           CASE WHEN entity = 'movie' AND list = 'genres' THEN 'genre'
                WHEN entity = 'movie' AND list = 'production_companies' THEN 'production'
                WHEN entity = 'movie_keywords' AND list = 'keywords' THEN 'keyword'
                WHEN entity = 'credits' AND list IN ('cast', 'crew') THEN 'person'
           END AS kind,
           CASE WHEN list = 'cast' THEN CASE WHEN billing < 10 THEN 1 END
                WHEN list = 'crew'
                    THEN CASE job WHEN 'Director' THEN 2 WHEN 'Producer' THEN 3 WHEN 'Screenplay' THEN 4 END
                ELSE 0
           END::BIGINT AS role_id
    FROM good_responses JOIN list_entries USING (seq)
)
WHERE kind IS NOT NULL AND role_id IS NOT NULL
