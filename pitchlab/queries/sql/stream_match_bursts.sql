-- uses: parse_events
WITH marked AS (
    SELECT
        *,
        sent_at > lag(sent_at) OVER (PARTITION BY match_id ORDER BY sent_at) + INTERVAL 10 MINUTE
            AS after_silence
    FROM parse_events
    WHERE match_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY match_id ORDER BY sent_at) AS burst
    FROM marked
)
SELECT
    match_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS event_count,
    count(*) FILTER (event_type IN (1, 2, 3, 8, 10) AND list_contains(tags, 101)) AS goals
FROM numbered
GROUP BY match_id, burst
