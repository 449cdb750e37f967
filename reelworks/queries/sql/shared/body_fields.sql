-- uses: good_responses
-- One row per field of a good body, with its value under the one type that it can be read as.
SELECT *,
       CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AND text >= '0001' THEN try_cast(text AS DATE) END AS day
FROM (
    SELECT seq, field.key AS field, field.type AS json_kind,
           CASE WHEN field.type = 'VARCHAR' THEN json_extract_string(field.value, '$') END AS text,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT') THEN try_cast(field.value AS BIGINT) END AS whole,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field.value::DOUBLE END AS number,
           CASE WHEN field.type = 'ARRAY' THEN json_extract(field.value, '$[*]') END AS entries
    FROM good_responses, json_each(doc) AS field
)
