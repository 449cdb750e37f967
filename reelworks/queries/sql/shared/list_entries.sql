-- uses: body_fields
-- One row per list entry with an integer id.
SELECT seq, field AS list, position,
       json_extract(entry, '$.id')::BIGINT AS id,
       CASE WHEN json_type(entry, '$.name') = 'VARCHAR' THEN json_extract_string(entry, '$.name') END AS name,
       json_extract_string(entry, '$.job') AS job,
       CASE WHEN json_type(entry, '$.order') IN ('BIGINT', 'UBIGINT') THEN json_extract(entry, '$.order')::BIGINT
            ELSE 0 END AS billing
FROM (SELECT seq, field, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM body_fields)
WHERE json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
