-- uses: request_documents
SELECT
    request_id,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc -> 'req_type')::VARCHAR = '1' THEN 'win'
        WHEN (doc -> 'req_type')::VARCHAR = '2' THEN 'profile'
        WHEN json_exists(doc, 'date') AND NOT json_exists(doc, 'req_type') THEN 'match'
        ELSE 'unsupported' END AS kind,
    doc ->> 'date' AS date, doc ->> 'label' AS label, doc ->> 'name' AS name,
    doc ->> '$.team1.name' AS team1, doc ->> '$.team2.name' AS team2,
    coalesce(len([k FOR k IN json_keys(doc, '$.team1') IF k <> 'name']), 0)::INT AS size1,
    coalesce(len([k FOR k IN json_keys(doc, '$.team2') IF k <> 'name']), 0)::INT AS size2
FROM request_documents
