-- uses: latest_txns
WITH latencies AS (
    SELECT txntype, transactiondomain,
           list(us ORDER BY us) FILTER (us >= 0) AS ascending,
           count(*) FILTER (us >= 0) AS txns,
           count(*) FILTER (us < 0) AS negative_txns
    FROM (SELECT *, date_diff('microsecond', created, transaction_commitat_local) AS us FROM latest_txns)
    WHERE us IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ascending),
       ascending[(txns * 50 + 99) // 100] AS p50_us,
       ascending[(txns * 95 + 99) // 100] AS p95_us,
       ascending[(txns * 99 + 99) // 100] AS p99_us,
       ascending[txns] AS max_us
FROM latencies
