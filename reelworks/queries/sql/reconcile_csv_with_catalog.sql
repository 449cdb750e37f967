-- uses: csv_movies
SELECT movie_id,
       CASE WHEN NOT in_table THEN 'csv_only' WHEN NOT in_csv THEN 'table_only'
            WHEN len(unequal) = 0 THEN 'same' ELSE 'different' END AS state,
       if(in_csv AND in_table, unequal, []) AS differing
FROM (
    SELECT movie_id, c.movie_id IS NOT NULL AS in_csv, m.movie_id IS NOT NULL AS in_table,
           [name FOR name IN [
               CASE WHEN c.title IS DISTINCT FROM nullif(m.title, '') THEN 'title' END,
               CASE WHEN c.overview IS DISTINCT FROM nullif(m.overview, '') THEN 'overview' END,
               CASE WHEN c.original_language IS DISTINCT FROM nullif(m.original_language, '')
                    THEN 'original_language' END,
               CASE WHEN c.popularity IS DISTINCT FROM m.popularity THEN 'popularity' END,
               CASE WHEN c.budget IS DISTINCT FROM m.budget THEN 'budget' END,
               CASE WHEN c.imdb_id IS DISTINCT FROM nullif(m.imdb_id, '') THEN 'imdb_id' END,
               CASE WHEN c.revenue IS DISTINCT FROM m.revenue THEN 'revenue' END,
               CASE WHEN c.runtime IS DISTINCT FROM m.runtime THEN 'runtime' END,
               CASE WHEN c.status IS DISTINCT FROM nullif(m.status, '') THEN 'status' END,
               CASE WHEN c.vote_average IS DISTINCT FROM m.vote_average THEN 'vote_average' END,
               CASE WHEN c.vote_count IS DISTINCT FROM m.vote_count THEN 'vote_count' END,
               CASE WHEN c.release_date IS DISTINCT FROM m.release_date THEN 'release_date' END
           ] IF name IS NOT NULL] AS unequal
    FROM (SELECT * FROM csv_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY record_no) = 1) AS c
    FULL JOIN movies AS m USING (movie_id)
)
