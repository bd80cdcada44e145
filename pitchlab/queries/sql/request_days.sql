-- uses: read_requests
SELECT request_id, if(date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(date AS DATE), NULL) AS asked_for
FROM read_requests
