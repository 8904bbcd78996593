-- uses: dated_fact
WITH monthly AS (
    SELECT month_start, wallet_key, walletid, count(DISTINCT txn_key) AS txns,
           sum(total_profit) AS profit
    FROM dated_fact f
    JOIN wallet_dim w ON w.id = f.wallet_key
    WHERE date_txn_created_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, 'top' AS side,
       (row_number() OVER (PARTITION BY month_start ORDER BY profit DESC, wallet_key))::INT AS wallet_rank
FROM monthly
QUALIFY wallet_rank <= 10
UNION ALL
SELECT *, 'bottom',
       (row_number() OVER (PARTITION BY month_start ORDER BY profit, wallet_key))::INT AS wallet_rank
FROM monthly
QUALIFY wallet_rank <= 10
