-- uses: match_performance, first_records
WITH ordered AS (
    SELECT
        p.*, kickoff,
        row_number() OVER career AS seq,
        list(performance) OVER career AS performances
    FROM match_performance p
    JOIN first_records USING (match_id)
    WINDOW career AS (PARTITION BY player_id ORDER BY kickoff NULLS FIRST, match_id)
), folded AS (
    SELECT
        *,
        list_reduce([0.5e0] || performances[:seq - 1], lambda rating, p: (p + rating) / 2)
            AS before,
        (performance + before) / 2 AS rating
    FROM ordered
)
SELECT
    player_id, match_id, seq, kickoff, team_id, played, rating,
    if(abs(rating - before) < 1e-12 * abs(before), 0, rating - before) AS change
FROM folded
