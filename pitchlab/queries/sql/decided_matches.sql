-- uses: first_records
SELECT * FROM first_records
WHERE status = 'Played' AND len(teams_data) = 2
    AND teams_data[1].team_id <> teams_data[2].team_id
    AND teams_data[1].score IS NOT NULL AND teams_data[2].score IS NOT NULL
