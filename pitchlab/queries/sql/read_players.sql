-- uses: csv_cells
WITH typed AS (
    SELECT
        file_id, line_no,
        try_cast(max(cell) FILTER (title = 'Id' AND cell SIMILAR TO '[0-9]+') AS BIGINT)
            AS player_id,
        max(cell) FILTER (title = 'name') AS name,
        max(cell) FILTER (title = 'role') AS role,
        try_cast(max(cell) FILTER (title = 'birthDate' AND cell SIMILAR TO '\d{4}-\d\d-\d\d')
            AS DATE) AS birth_date,
        max(cell) FILTER (title = 'birthArea') AS birth_area,
        max(cell) FILTER (title = 'foot') AS foot,
        try_cast(max(cell) FILTER (title = 'height' AND cell SIMILAR TO '[0-9]+') AS INT) AS height,
        try_cast(max(cell) FILTER (title = 'weight' AND cell SIMILAR TO '[0-9]+') AS INT) AS weight,
        coalesce(
            list({'name': title, 'value': cell} ORDER BY column_no) FILTER (title NOT IN (
                'Id', 'name', 'role', 'birthDate', 'birthArea', 'foot', 'height', 'weight')),
            []) AS other_fields
    FROM csv_cells
    WHERE kind = 'players'
    GROUP BY file_id, line_no
)
SELECT
    *,
    CASE
        WHEN player_id IS NULL THEN 'bad_id'
        WHEN name IS NULL THEN 'no_name'
        WHEN birth_date IS NULL THEN 'bad_birth_date' END AS problem
FROM typed
