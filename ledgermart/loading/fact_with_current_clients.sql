-- The fact after the transactions with an outdated client version were restated a day later.
-- Their rows for current versions remain; without any, one copy remains with no client.
-- The id is left out, since it changes with the client key.
-- uses: transaction_fact
WITH judged AS (
    SELECT f.* EXCLUDE (id), ifnull(c.currentflag, false) AS is_current,
           bool_or(c.id IS NOT NULL AND NOT is_current) OVER txn AS affected,
           bool_or(is_current) OVER txn AS has_current,
           client_key = min(client_key) OVER txn AS is_first
    FROM transaction_fact f
    LEFT JOIN client_dim c ON c.id = f.client_key
    WINDOW txn AS (PARTITION BY txn_key)
)
SELECT * EXCLUDE (is_current, affected, has_current, is_first) REPLACE (
    if(is_current, client_key, NULL) AS client_key,
    is_employee AND is_current AS is_employee,
    if(affected, loaddate + INTERVAL 1 DAY, loaddate) AS loaddate)
FROM judged
WHERE NOT affected OR is_current OR NOT has_current AND is_first
