WITH changes (table_name, changed, loaddate) AS (
    SELECT 'txn_dim', transaction_modifiedat_local, loaddate FROM txn_dim
    UNION ALL SELECT 'wallet_dim', validfrom, loaddate FROM wallet_dim
    UNION ALL SELECT 'bank_payment_txns', createdat, loaddate FROM bank_payment_txns
    UNION ALL SELECT 'bank_payments', createdat, loaddate FROM bank_payments
), lags AS (
    SELECT table_name,
           ceil((epoch_us(loaddate + INTERVAL 3 HOUR) - epoch_us(changed)) / 60e6)::BIGINT AS waited
    FROM changes
), listed AS (
    SELECT table_name, count(waited) AS dated_rows, count(*) - dated_rows AS undated_rows,
           list(waited ORDER BY waited NULLS LAST) AS waits
    FROM lags
    GROUP BY table_name
)
SELECT table_name, dated_rows, undated_rows,
       waits[(dated_rows * 50 + 99) // 100] AS p50_minutes,
       waits[(dated_rows * 95 + 99) // 100] AS p95_minutes,
       waits[(dated_rows * 99 + 99) // 100] AS p99_minutes,
       waits[dated_rows] AS max_minutes
FROM listed
