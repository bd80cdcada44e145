-- uses: time_on_pitch
WITH classed AS (
    SELECT
        feed_id, event_no,
        CASE
            WHEN e.match_id IS NULL OR e.player_id IS NULL THEN 'missing_id'
            WHEN e.player_id = 0 THEN 'unidentified'
            WHEN e.match_id NOT IN (SELECT match_id FROM match_records) THEN 'no_match_record'
            WHEN t.player_id IS NULL THEN 'not_in_squad'
            WHEN e.player_id NOT IN (SELECT player_id FROM players) THEN 'not_in_register'
            WHEN coalesce(event_type, -1) NOT IN (1, 2, 3, 8, 10) THEN 'uncounted_type'
            ELSE 'clean' END AS class
    FROM match_events e
    LEFT JOIN time_on_pitch t ON t.match_id = e.match_id AND t.player_id = e.player_id
)
SELECT
    feed_id, count(*) AS row_count, count(*) - count(DISTINCT event_no) AS repeats,
    count(DISTINCT event_no) FILTER (class = 'missing_id') AS missing_id,
    count(DISTINCT event_no) FILTER (class = 'unidentified') AS unidentified,
    count(DISTINCT event_no) FILTER (class = 'no_match_record') AS no_match_record,
    count(DISTINCT event_no) FILTER (class = 'not_in_squad') AS not_in_squad,
    count(DISTINCT event_no) FILTER (class = 'not_in_register') AS not_in_register,
    count(DISTINCT event_no) FILTER (class = 'uncounted_type') AS uncounted_type,
    count(DISTINCT event_no) FILTER (class = 'clean') AS clean
FROM classed
GROUP BY feed_id
