-- uses: source_events, duplicate_matches
SELECT DISTINCT e.* REPLACE (coalesce(d.original_id, e.match_id) AS match_id)
FROM source_events e LEFT JOIN duplicate_matches d ON d.match_id = e.match_id
