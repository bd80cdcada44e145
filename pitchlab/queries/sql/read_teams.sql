-- uses: csv_cells
WITH typed AS (
    SELECT
        file_id, line_no,
        try_cast(max(cell) FILTER (title = 'Id' AND cell SIMILAR TO '[0-9]+') AS BIGINT) AS team_id,
        max(cell) FILTER (title = 'name') AS name
    FROM csv_cells
    WHERE kind = 'teams'
    GROUP BY file_id, line_no
), winners AS (
    SELECT team_id, first(name ORDER BY file_id DESC, line_no) AS name, count(*) AS valid_lines
    FROM typed
    WHERE team_id IS NOT NULL AND name IS NOT NULL
    GROUP BY team_id
)
SELECT
    team_id, coalesce(w.name, t.name) AS name, t.name AS old_name,
    coalesce(valid_lines, 0) AS valid_lines,
    CASE
        WHEN t.team_id IS NULL THEN 'inserted'
        WHEN coalesce(w.name, t.name) IS DISTINCT FROM t.name THEN 'updated'
        ELSE 'unchanged' END AS action
FROM teams t
FULL JOIN winners w USING (team_id)
