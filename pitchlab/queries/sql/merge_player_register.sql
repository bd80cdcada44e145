-- uses: read_players
WITH winners AS (
    SELECT * FROM read_players
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY file_id DESC, line_no) = 1
), merged AS (
    SELECT
        player_id, coalesce(w.name, p.name) AS name, coalesce(w.role, p.role) AS role,
        coalesce(w.birth_date::VARCHAR, p.birth_date) AS birth_date,
        coalesce(w.birth_area, p.birth_area) AS birth_area, coalesce(w.foot, p.foot) AS foot,
        coalesce(w.height, p.height) AS height, coalesce(w.weight, p.weight) AS weight
    FROM players p
    FULL JOIN winners w USING (player_id)
)
SELECT
    *,
    CASE
        WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'inserted'
        WHEN player_id IN (SELECT player_id FROM (FROM merged EXCEPT FROM players)) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM merged
