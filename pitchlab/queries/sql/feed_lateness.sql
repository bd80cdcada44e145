WITH lateness AS (
    SELECT
        feed_id,
        (max(epoch_us(sent_at)) OVER (PARTITION BY feed_id ORDER BY line_id) - epoch_us(sent_at))
            / 1e6 AS late
    FROM feed_lines
)
SELECT
    feed_id, count(*) AS line_count,
    count(*) FILTER (late > 0) AS late_lines, count(*) FILTER (late > 60) AS over_minute,
    count(*) FILTER (late > 3600) AS over_hour, count(*) FILTER (late > 86400) AS over_day,
    max(late) AS max_late_seconds
FROM lateness
GROUP BY ALL
