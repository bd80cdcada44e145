-- uses: squad_pairs
SELECT request_id, side, count(*) FILTER (known) AS known_pairs, avg(chemistry) AS squad_chemistry
FROM squad_pairs
GROUP BY ALL
