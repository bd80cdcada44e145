-- uses: listings
SELECT
    match_id,
    row_number() OVER (PARTITION BY match_id ORDER BY team_no, starter, entry_no)::INT AS position,
    team_id, side, player_id, starter,
    if(regexp_full_match(goals, '[0-9]{1,9}'), goals, '0')::INT AS goals,
    if(regexp_full_match(own_goals, '[0-9]{1,9}'), own_goals, '0')::INT AS own_goals,
    if(regexp_full_match(yellow_cards, '[0-9]{1,9}'), yellow_cards, '0')::INT > 0 AS yellow_card,
    if(regexp_full_match(red_cards, '[0-9]{1,9}'), red_cards, '0')::INT > 0 AS red_card
FROM listings
