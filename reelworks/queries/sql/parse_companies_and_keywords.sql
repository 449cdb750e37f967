-- uses: current_details
SELECT kind, id, name, origin_country FROM current_details WHERE kind <> 'person'
