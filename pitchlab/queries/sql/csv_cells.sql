-- One row per data line and header column of the delivered CSV files.
WITH split AS (
    SELECT
        *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM register_lines
), with_header AS (
    SELECT *, first_value(fields) OVER file AS header, first_value(line) OVER file AS header_line
    FROM split
    WINDOW file AS (PARTITION BY kind, file_id ORDER BY line_no)
), cells AS (
    SELECT *, generate_subscripts(coalesce(header, [NULL]), 1) AS column_no
    FROM with_header
    WHERE line <> '' AND line IS DISTINCT FROM header_line
)
SELECT
    kind, file_id, line_no, column_no, header[column_no] AS title,
    nullif(fields[column_no], '') AS cell
FROM cells
