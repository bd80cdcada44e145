-- uses: listings, substitutions
WITH first_listings AS (
    SELECT * FROM listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, player_id ORDER BY team_no, starter DESC, entry_no)
)
SELECT
    l.match_id, player_id, team_id, starter,
    arg_max(minute, substitution_no) FILTER (player_id = player_in) AS minute_in,
    arg_max(minute, substitution_no) FILTER (player_id = player_out) AS minute_out,
    arg_max(minute, substitution_no) FILTER (player_id IN (player_in, player_out)) AS last_minute
FROM first_listings l
LEFT JOIN substitutions s
    ON s.match_id = l.match_id AND s.team_no = l.team_no AND s.minute IS NOT NULL
GROUP BY ALL
