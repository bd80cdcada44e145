-- uses: match_performance, time_on_pitch_corrected
SELECT
    match_id, player_id, p.team_id, t.minutes, true AS played,
    contribution * if(t.minutes >= 90, 1.05e0, t.minutes / 90)
        * (1 - 0.005e0 * fouls - 0.05e0 * own_goals) AS performance
FROM match_performance p
JOIN time_on_pitch_corrected t USING (match_id, player_id)
WHERE t.minutes > 0
