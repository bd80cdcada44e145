-- uses: timed_listings
SELECT
    match_id, player_id, team_id, starter,
    if(starter, 0, coalesce(minute_in, 0)) AS on_minute,
    if(starter OR minute_in IS NOT NULL, coalesce(minute_out, 90), 0) AS off_minute,
    greatest(off_minute::BIGINT - on_minute, 0) AS minutes
FROM timed_listings
