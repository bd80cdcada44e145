WITH counts AS (
    SELECT
        feed_id, player_id, count(*) AS n,
        (sum(count(*)) OVER (PARTITION BY feed_id))::BIGINT AS feed_events
    FROM match_events
    WHERE player_id IS NOT NULL
    GROUP BY feed_id, player_id
)
SELECT
    feed_id, feed_events,
    coalesce(list(player_id ORDER BY n DESC, player_id) FILTER (200 * n >= feed_events), [])
        AS player_ids,
    coalesce(list(n ORDER BY n DESC) FILTER (200 * n >= feed_events), []) AS estimates
FROM counts
GROUP BY feed_id, feed_events
