-- uses: keyed_link_entries, gated_movies
SELECT * FROM keyed_link_entries JOIN gated_movies USING (movie_id) WHERE is_current AND outcome = 'kept'
