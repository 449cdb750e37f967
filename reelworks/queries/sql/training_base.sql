-- uses: labels
SELECT movie_id, target, label, budget, runtime, release_date, original_language FROM labels
