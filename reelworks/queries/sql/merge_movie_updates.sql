-- uses: refreshed_movies
SELECT * EXCLUDE (applied_seq), applied_seq IS NOT NULL AS updated FROM refreshed_movies
