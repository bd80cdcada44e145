SELECT
    player_id, role,
    if(birth_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(birth_date AS DATE), NULL) AS born
FROM players
