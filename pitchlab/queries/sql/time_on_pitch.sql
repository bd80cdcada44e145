-- uses: timed_listings
SELECT
    match_id, player_id, team_id, starter,
    if(starter, 0, coalesce(last_minute, 0)) AS on_minute,
    if(starter, coalesce(last_minute, 90), if(last_minute IS NULL, 0, 90)) AS off_minute,
    off_minute::BIGINT - on_minute AS minutes
FROM timed_listings
