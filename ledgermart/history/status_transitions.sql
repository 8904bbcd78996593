SELECT txntype, from_status, to_status, count(*) AS transitions,
       avg(wait_seconds) AS mean_wait_seconds, max(wait_seconds) AS max_wait_seconds
FROM (
    SELECT txntype, lag(transactionstatus) OVER txn AS from_status, transactionstatus AS to_status,
           date_diff('microsecond', lag(transaction_modifiedat_local) OVER txn,
                     transaction_modifiedat_local) / 1e6 AS wait_seconds
    FROM txn_dim
    WHERE txndetailsid IS NOT NULL
    WINDOW txn AS (PARTITION BY txndetailsid ORDER BY transaction_modifiedat_local NULLS FIRST, id)
    QUALIFY row_number() OVER txn > 1
)
GROUP BY ALL
