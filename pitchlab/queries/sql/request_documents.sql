WITH tidied AS (
    SELECT
        request_id,
        body.replace(chr(9), '').replace(chr(10), '').replace(',}', '}').replace(',]', ']') AS text
    FROM requests
)
SELECT
    request_id,
    CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL) END AS doc
FROM tidied
