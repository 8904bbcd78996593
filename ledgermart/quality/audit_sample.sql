SELECT id AS txn_key, date_trunc('month', transaction_createdat_local)::DATE AS month_start,
       txntype, amount,
       count(*) OVER stratum AS stratum_rows,
       stratum_rows / least(stratum_rows, 25) AS weight
FROM txn_dim
WHERE transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')
WINDOW stratum AS (PARTITION BY date_trunc('month', transaction_createdat_local), txntype)
QUALIFY row_number() OVER (stratum ORDER BY sha256(id)) <= 25
