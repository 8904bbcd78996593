-- uses: transaction_fact
SELECT month_start, sum(charged) AS output_vat, sum(paid) AS input_vat,
       sum(charged - paid) AS net_vat,
       sum(sum(charged - paid)) OVER (PARTITION BY year(month_start) ORDER BY month_start)
           AS year_to_date_vat,
       count(*) FILTER (least(charged, paid) < 0) AS negative_rows
FROM (
    SELECT date_trunc('month', full_date)::DATE AS month_start,
           total_revenue_after_vat - total_revenue_before_vat AS charged,
           total_cost_after_vat - total_cost_before_vat AS paid
    FROM transaction_fact
    JOIN date_dim ON date_id = date_txn_commit_key
)
GROUP BY month_start
