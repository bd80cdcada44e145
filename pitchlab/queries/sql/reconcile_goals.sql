-- uses: squad_rows, player_match_counters
WITH sheets AS (
    SELECT
        match_id, player_id,
        max(goals)::BIGINT AS sheet_goals, max(own_goals)::BIGINT AS sheet_own_goals
    FROM squad_rows GROUP BY ALL
)
SELECT
    match_id, player_id, sheet_goals, sheet_own_goals,
    goals AS event_goals, own_goals AS event_own_goals,
    CASE
        WHEN sheet_goals IS NULL THEN 'not_on_sheet'
        WHEN goals IS NULL THEN 'no_events'
        ELSE 'counts_differ' END AS problem
FROM sheets
FULL JOIN player_match_counters USING (match_id, player_id)
WHERE match_id IN (SELECT match_id FROM sheets INTERSECT SELECT match_id FROM player_match_counters)
    AND (coalesce(sheet_goals, 0) <> coalesce(goals, 0)
        OR coalesce(sheet_own_goals, 0) <> coalesce(own_goals, 0))
