-- Fact rows with their date of creation and short names for the measures before VAT.
-- uses: transaction_fact
SELECT f.*, d.full_date, date_trunc('month', d.full_date)::DATE AS month_start,
       total_revenue_before_vat AS row_revenue, total_cost_before_vat AS row_cost
FROM transaction_fact f
LEFT JOIN date_dim d ON d.date_id = f.date_txn_created_key
