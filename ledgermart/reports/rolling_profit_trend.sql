-- uses: dated_fact
WITH daily AS (
    SELECT transactiondomain, full_date, sum(total_profit) AS earned
    FROM dated_fact f
    JOIN txn_dim t ON t.id = f.txn_key
    WHERE full_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT DISTINCT transactiondomain,
           unnest((SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY) FROM daily))::DATE
               AS profit_date
    FROM (SELECT DISTINCT transactiondomain FROM daily)
), filled AS (
    SELECT c.*, ifnull(earned, 0) AS profit
    FROM calendar c
    LEFT JOIN daily d
           ON d.full_date = c.profit_date AND d.transactiondomain IS NOT DISTINCT FROM c.transactiondomain
)
SELECT *, sum(profit) OVER (trail ROWS 6 PRECEDING) AS profit_7d,
       sum(profit) OVER (trail ROWS 27 PRECEDING) AS profit_28d,
       profit - lag(profit, 7) OVER trail AS week_change
FROM filled
WINDOW trail AS (PARTITION BY transactiondomain ORDER BY profit_date)
