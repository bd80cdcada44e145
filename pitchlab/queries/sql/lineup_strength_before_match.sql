-- uses: time_on_pitch, rating_history, chemistry_deltas
WITH calendar AS (
    SELECT match_id, row_number() OVER (ORDER BY kickoff NULLS FIRST, match_id) AS turn
    FROM first_records
), fielded AS (
    SELECT match_id, team_id, player_id, turn
    FROM time_on_pitch JOIN calendar USING (match_id)
    WHERE starter AND team_id IS NOT NULL
), singles AS (
    SELECT
        s.match_id, s.team_id, s.player_id,
        coalesce(arg_max(r.rating, r.turn), 0.5e0) AS rating,
        count(*) FILTER (r.played) AS experience
    FROM fielded s
    LEFT JOIN (SELECT * FROM rating_history JOIN calendar USING (match_id)) r
        ON r.player_id = s.player_id AND r.turn < s.turn
    GROUP BY ALL
), pairs AS (
    SELECT a.match_id, a.team_id, 0.5e0 + coalesce(sum(d.delta), 0) AS chemistry
    FROM fielded a
    JOIN fielded b
        ON a.match_id = b.match_id AND a.team_id = b.team_id AND a.player_id < b.player_id
    LEFT JOIN (SELECT * FROM chemistry_deltas JOIN calendar USING (match_id)) d
        ON d.player_a = a.player_id AND d.player_b = b.player_id AND d.turn < a.turn
    GROUP BY a.match_id, a.team_id, a.player_id, b.player_id
)
SELECT *
FROM (
    SELECT
        match_id, team_id, count(*) AS starters,
        count(*) FILTER (experience < 5) AS cold_starters, avg(rating) AS mean_rating
    FROM singles GROUP BY ALL
)
LEFT JOIN (SELECT match_id, team_id, avg(chemistry) AS mean_chemistry FROM pairs GROUP BY ALL)
    USING (match_id, team_id)
