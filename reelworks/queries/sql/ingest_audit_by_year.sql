-- uses: ingested_rows, kept_link_entries
SELECT year, table_name, sum(collected)::BIGINT AS collected, sum(inserted)::BIGINT AS inserted
FROM (
    SELECT range::INTEGER AS year,
           unnest(['movies', 'people', 'productions', 'keywords',
                   'movie_people', 'movie_productions', 'movie_genres', 'movie_keywords']) AS table_name,
           0 AS collected, 0 AS inserted
    FROM range(2026, 2037)
    UNION ALL
    SELECT year, table_name, if(contains(row_key, '/'), 0, 1), 1
    FROM ingested_rows
    WHERE outcome = 'inserted' AND table_name <> 'genres'
    UNION ALL
    SELECT year, link_table, 1, 0 FROM kept_link_entries
)
GROUP BY year, table_name
