-- uses: good_responses, body_fields
SELECT wanted.entity, wanted.field, count(answer.seq) AS responses,
       count(answer.seq) FILTER (coalesce(json_kind, 'NULL') = 'NULL') AS missing,
       CASE expected WHEN 'number' THEN count(number) WHEN 'whole' THEN count(whole) ELSE count(day) END AS valid,
       count(answer.seq) - missing - valid AS invalid
FROM (VALUES
    ('movie', 'popularity', 'number'), ('movie', 'budget', 'number'), ('movie', 'revenue', 'number'),
    ('movie', 'runtime', 'number'), ('movie', 'vote_average', 'number'), ('movie', 'vote_count', 'whole'),
    ('movie', 'release_date', 'day'), ('person', 'gender', 'whole'), ('person', 'popularity', 'number'),
    ('person', 'birthday', 'day'), ('person', 'deathday', 'day')
) AS wanted (entity, field, expected)
LEFT JOIN good_responses AS answer ON answer.entity = wanted.entity AND is_current
LEFT JOIN body_fields AS found ON found.seq = answer.seq AND found.field = wanted.field
GROUP BY wanted.entity, wanted.field, expected
