-- uses: dated_fact
SELECT full_date, txntype, count(*) AS fact_rows, count(DISTINCT txn_key) AS txns,
       sum(row_revenue) AS revenue, sum(row_cost) AS cost, sum(total_profit) AS profit,
       count(*) FILTER (total_profit < 0) AS loss_rows,
       profit::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin
FROM dated_fact f
JOIN txn_dim t ON t.id = f.txn_key
GROUP BY full_date, txntype
