WITH actions AS (
    SELECT DISTINCT
        match_id, match_period, event_sec, event_no, team_id, player_id, event_type,
        CASE
            WHEN list_contains([tag.id FOR tag IN tags], 102) THEN 'own_goal'
            WHEN list_contains([tag.id FOR tag IN tags], 101) THEN 'goal'
            WHEN event_type = 10 THEN 'shot' END AS finish
    FROM match_events
    WHERE event_type IN (3, 7, 8, 10) AND isfinite(event_sec)
        AND match_id IS NOT NULL AND team_id IS NOT NULL AND match_period IS NOT NULL
), ended AS (
    SELECT
        *,
        coalesce(finish, CASE
            WHEN lead(team_id) OVER in_order IS NULL THEN 'period_end'
            WHEN lead(team_id) OVER in_order <> team_id THEN 'lost' END) AS ending
    FROM actions
    WINDOW in_order AS (PARTITION BY match_id, match_period ORDER BY event_sec, event_no)
), numbered AS (
    SELECT
        *,
        1 + count(ending) OVER (
            PARTITION BY match_id, match_period ORDER BY event_sec, event_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS possession
    FROM ended
)
SELECT
    match_id, match_period, possession, team_id,
    min(event_sec) AS start_sec, max(event_sec) AS end_sec, count(*) AS event_count,
    count(*) FILTER (event_type = 8) AS passes,
    count(DISTINCT nullif(player_id, 0)) AS player_count, max(ending) AS ending
FROM numbered
GROUP BY match_id, match_period, possession, team_id
