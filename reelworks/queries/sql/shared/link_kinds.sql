SELECT * FROM (VALUES
    ('genre', 'movie_genres', 'genres', 'movie'),
    ('keyword', 'movie_keywords', 'keywords', 'movie_keywords'),
    ('person', 'movie_people', 'people', 'credits'),
    ('production', 'movie_productions', 'productions', 'movie')
) AS kinds (kind, link_table, dimension_table, source_entity)
