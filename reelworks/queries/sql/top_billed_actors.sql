-- uses: link_entries, current_details
SELECT movie_id, ref_id AS actor_id, min(billing)::INTEGER AS billing, gender, name, popularity
FROM link_entries AS link LEFT JOIN current_details AS details ON details.kind = 'person' AND id = ref_id
WHERE is_current AND role_id = 1
GROUP BY ALL
