-- uses: source_events, parse_events
SELECT * FROM source_events
UNION ALL BY NAME
SELECT * FROM parse_events
