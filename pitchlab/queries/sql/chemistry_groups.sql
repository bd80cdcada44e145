-- uses: partner_rows, last_ratings
WITH RECURSIVE good_links AS (
    SELECT * FROM partner_rows WHERE matches_together >= 5 AND round(chemistry, 6) > 0.5
), reach(player_id, reached) AS (
    SELECT player_id, player_id FROM last_ratings
    UNION
    SELECT r.player_id, l.partner_id FROM reach r JOIN good_links l ON l.player_id = r.reached
)
SELECT
    player_id,
    (SELECT count(*) FROM good_links l WHERE l.player_id = reach.player_id) AS links,
    min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY player_id
