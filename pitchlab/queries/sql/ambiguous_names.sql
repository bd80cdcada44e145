SELECT
    player_id, name,
    min(player_id) OVER folded AS group_id, count(*) OVER folded AS group_size,
    min(player_id) OVER (PARTITION BY name) AS resolves_to, resolves_to = player_id AS reachable
FROM players
WHERE name IS NOT NULL
WINDOW folded AS (
    PARTITION BY trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' '))
QUALIFY group_size > 1
