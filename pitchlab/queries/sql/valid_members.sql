-- uses: validate_squad
SELECT * FROM request_squads
WHERE request_id NOT IN (SELECT request_id FROM validate_squad WHERE status <> 'ok')
