-- uses: first_records
SELECT match_id, generate_subscripts(teams_data, 1) AS team_no, unnest(teams_data) AS team
FROM first_records
