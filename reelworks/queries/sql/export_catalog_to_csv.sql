SELECT * REPLACE (nullif(title, '') AS title, nullif(overview, '') AS overview,
                  nullif(original_language, '') AS original_language, nullif(imdb_id, '') AS imdb_id,
                  nullif(status, '') AS status)
FROM movies
