-- uses: match_report
SELECT
    request_id, status, match_id, winner, venue, gameweek,
    len(goals)::INT AS scorers, len(own_goals)::INT AS own_goal_scorers,
    len(yellow_cards)::INT AS booked, len(red_cards)::INT AS sent_off
FROM match_report
