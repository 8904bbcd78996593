-- Dimension keys with every pair of a cost and a revenue line; equal pairs are counted.
-- uses: txn_dimension_keys, charge_cost_table, charge_revenue_table
SELECT k.*, t.amount,
       c.total_cost_before_vat AS cost, r.total_revenue_before_vat AS revenue,
       c.total_cost_after_vat AS gross_cost, r.total_revenue_after_vat AS gross_revenue,
       count(*) AS merged_pairs
FROM txn_dimension_keys k
JOIN txn_dim t ON t.id = k.txn_key
LEFT JOIN charge_cost_table c USING (txndetailsid)
LEFT JOIN charge_revenue_table r USING (txndetailsid)
GROUP BY ALL
