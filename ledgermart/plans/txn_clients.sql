-- Transaction versions with their parsed client JSON and the client id in it.
SELECT *,
       CASE WHEN json_type(client_json, '$.clientId') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(client_json, '$.clientId') END AS client_ref
FROM (SELECT *, CASE WHEN json_valid(clientdetails) THEN clientdetails END AS client_json FROM txn_dim)
