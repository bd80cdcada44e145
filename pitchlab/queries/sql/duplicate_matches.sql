-- uses: first_records
WITH fixtures AS (
    SELECT *, list_sort(list_distinct([team.team_id FOR team IN teams_data])) AS team_ids
    FROM first_records
)
SELECT
    f.match_id, f.match_date, f.team_ids,
    arg_min(other.match_id, other.record_no) AS original_id, count(*) AS copies,
    f.match_id <> original_id AS is_duplicate,
    (SELECT count(*) FROM match_events e WHERE e.match_id = f.match_id) AS event_count
FROM fixtures f
JOIN fixtures other USING (match_date, team_ids)
WHERE len(f.team_ids) = 2
GROUP BY f.match_id, f.match_date, f.team_ids
HAVING copies > 1
