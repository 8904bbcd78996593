-- uses: dated_fact
SELECT client_key, month_start, clientid, clientname,
       count(DISTINCT txn_key) AS txns, count(DISTINCT wallet_key) AS wallets,
       sum(row_revenue) AS revenue, sum(row_cost) AS cost, sum(total_profit) AS profit,
       (rank() OVER (PARTITION BY month_start ORDER BY sum(total_profit) DESC))::INT AS profit_rank
FROM dated_fact f
JOIN client_dim c ON c.id = f.client_key AND c.currentflag
WHERE month_start IS NOT NULL
GROUP BY client_key, month_start, clientid, clientname
