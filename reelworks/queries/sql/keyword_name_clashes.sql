-- uses: current_details
SELECT * FROM (
    SELECT id AS keyword_id, name AS keyword_name,
           coalesce(holder.keyword_id, min(id) OVER (PARTITION BY name)) AS holder_id,
           holder.keyword_id IS NOT NULL AS holder_stored
    FROM current_details
    LEFT JOIN (SELECT keyword_name, min(keyword_id) AS keyword_id FROM keywords GROUP BY keyword_name) AS holder
        ON holder.keyword_name = name
    WHERE kind = 'keyword' AND name IS NOT NULL AND id NOT IN (SELECT keyword_id FROM keywords)
)
WHERE keyword_id <> holder_id
