WITH marked AS (
    SELECT walletdetailsid, transactionstatus, transaction_createdat_local AS created,
           created > lag(created) OVER (PARTITION BY walletdetailsid ORDER BY created)
               + INTERVAL 30 MINUTE AS opens
    FROM txn_dim
    WHERE walletdetailsid IS NOT NULL AND created IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY walletdetailsid ORDER BY created) AS visit
    FROM marked
)
SELECT walletdetailsid, min(created) AS session_start, max(created) AS session_end,
       count(*) AS txn_rows,
       count(*) FILTER (transactionstatus = 'TransactionStatus_FAILED') AS failed_rows
FROM numbered
GROUP BY walletdetailsid, visit
