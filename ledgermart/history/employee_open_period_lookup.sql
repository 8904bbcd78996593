WITH matched AS (
    SELECT DISTINCT t.id AS txn_key, e.*
    FROM txn_dim t
    JOIN wallet_dim w ON w.currentflag AND w.walletid = t.walletdetailsid
    JOIN employee_dim e ON e.employee_mobile = w.walletnumber
    WHERE t.transaction_createdat_local >= e.employee_createdat_local
      AND t.transaction_createdat_local <= ifnull(e.employee_deletedat_local, 'infinity')
)
SELECT txn_key, id AS employee_key, clientid, count(*) OVER txn AS matches,
       count(employee_deletedat_local) OVER txn = 0 AS missed_by_fact
FROM matched
WINDOW txn AS (PARTITION BY txn_key)
QUALIFY row_number() OVER (txn ORDER BY employee_createdat_local DESC, id DESC) = 1
