-- uses: first_records
SELECT
    match_id, record_no, competition_id, season, gameweek, status, kickoff, date_text, match_date,
    label, duration, winner, venue
FROM first_records
