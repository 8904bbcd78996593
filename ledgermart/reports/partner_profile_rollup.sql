-- uses: dated_fact
SELECT (3 - grouping(partnerid) - grouping(profile_name) - grouping(quarter_start))::INT AS depth,
       partnerid, profile_name, quarter_start,
       count(DISTINCT txn_key) AS txns, count(DISTINCT wallet_key) AS wallets,
       sum(row_revenue) AS revenue, sum(total_profit) AS profit
FROM (SELECT *, date_trunc('quarter', full_date)::DATE AS quarter_start FROM dated_fact) f
LEFT JOIN profile_dim p ON p.id = f.profile_key
GROUP BY ROLLUP (partnerid, profile_name, quarter_start)
