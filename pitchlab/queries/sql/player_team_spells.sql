-- uses: time_on_pitch
WITH ordered AS (
    SELECT
        t.*, kickoff,
        row_number() OVER (PARTITION BY player_id ORDER BY kickoff NULLS FIRST, match_id) AS turn,
        turn - row_number() OVER (
            PARTITION BY player_id, team_id ORDER BY kickoff NULLS FIRST, match_id) AS island
    FROM time_on_pitch t JOIN first_records USING (match_id)
    WHERE team_id IS NOT NULL
), spells AS (
    SELECT
        player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(turn)) AS spell, team_id,
        first(match_id ORDER BY turn) AS first_match_id,
        last(match_id ORDER BY turn) AS last_match_id,
        count(*) AS listed, sum(greatest(minutes, 0))::BIGINT AS minutes,
        first(kickoff ORDER BY turn) AS valid_from
    FROM ordered
    GROUP BY player_id, team_id, island
)
SELECT *, lead(valid_from) OVER career AS valid_to, lead(spell) OVER career IS NULL AS is_current
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY spell)
