-- uses: txn_clients
SELECT txntype, outcome, count(*) AS txn_rows, max(length(clientdetails))::INT AS max_length
FROM (
    SELECT *, CASE WHEN clientdetails IS NULL THEN 'absent'
                   WHEN client_json IS NULL THEN 'invalid'
                   WHEN json_type(client_json) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT json_exists(client_json, '$.clientId') THEN 'no_key'
                   WHEN client_ref IS NULL THEN 'unusable'
                   WHEN client_ref IN (SELECT clientid FROM client_dim) THEN 'matched'
                   ELSE 'unknown' END AS outcome
    FROM txn_clients
)
GROUP BY ALL
