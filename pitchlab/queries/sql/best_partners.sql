-- uses: partner_rows
SELECT
    r.player_id,
    row_number() OVER (
        PARTITION BY r.player_id ORDER BY round(chemistry, 6) DESC, partner_id)::INT AS place,
    partner_id, p.name AS partner_name, matches_together, chemistry
FROM partner_rows r
LEFT JOIN players p ON p.player_id = r.partner_id
WHERE matches_together >= 1
QUALIFY place <= 3
