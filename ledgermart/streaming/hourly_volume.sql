-- uses: finite_txns
SELECT date_trunc('hour', created) AS window_start, transactiondomain, count(*) AS txn_rows,
       count(*) FILTER (transactionstatus = 'TransactionStatus_FAILED') AS failed_rows,
       ifnull(sum(amount_cents) FILTER (billable), 0) AS billable_amount
FROM finite_txns
WHERE created IS NOT NULL
GROUP BY ALL
