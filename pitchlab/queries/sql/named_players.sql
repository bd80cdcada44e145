SELECT * FROM players QUALIFY player_id = min(player_id) OVER (PARTITION BY name)
