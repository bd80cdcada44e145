-- uses: source_records
SELECT
    *,
    CASE WHEN regexp_full_match(date_utc, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(date_utc AS TIMESTAMP) END AS kickoff,
    CASE WHEN date_utc IS NOT NULL THEN split_part(date_utc, ' ', 1) END AS date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
        THEN try_cast(date_text AS DATE) END AS match_date
FROM source_records
QUALIFY record_no = min(record_no) OVER (PARTITION BY match_id)
