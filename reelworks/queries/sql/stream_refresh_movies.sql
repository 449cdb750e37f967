-- uses: refreshed_movies, established_movies
SELECT movie_id, popularity, revenue, status, vote_average, vote_count, release_date, applied_seq
FROM refreshed_movies SEMI JOIN established_movies USING (movie_id)
