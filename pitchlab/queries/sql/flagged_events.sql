-- uses: source_events
WITH tagged AS (
    SELECT
        *,
        coalesce(event_type, -1) AS code,
        code IN (1, 2, 3, 8, 10) AS counted,
        coalesce(list_contains(tags, 101), false) AS goal,
        coalesce(list_contains(tags, 102), false) AS own_goal,
        coalesce(list_contains(tags, 302), false) AS key_pass,
        coalesce(list_contains(tags, 701), false) AS won,
        coalesce(list_contains(tags, 702), false) AS neutral,
        coalesce(list_contains(tags, 1801), false) AS accurate
    FROM source_events
)
SELECT
    event_no, match_id, team_id, player_id,
    code = 8 AS passes,
    code = 8 AND key_pass AND accurate AS accurate_key_passes,
    code = 8 AND key_pass AS key_passes,
    code = 8 AND accurate AS accurate_passes,
    code = 1 AS duels,
    code = 1 AND neutral AS neutral_duels,
    code = 1 AND won AND NOT neutral AS won_duels,
    code = 3 AS free_kicks,
    code = 3 AND accurate AS effective_free_kicks,
    code = 3 AND sub_type IS NOT DISTINCT FROM 35 AND goal AS penalties_scored,
    code = 10 AS shots,
    code = 10 AND accurate AND goal AS shots_scored,
    code = 10 AND accurate AS shots_on_target,
    code = 2 AS fouls,
    counted AND own_goal AS own_goals,
    counted AND goal AS goals
FROM tagged
