-- uses: partner_rows
SELECT player_id, count(*) AS partners, avg(chemistry) AS mean_chemistry
FROM partner_rows
GROUP BY ALL
