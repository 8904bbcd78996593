-- uses: revenue_bank_payment, revenue_disbursement, revenue_atm, revenue_direct_fees
WITH stacked AS (
    SELECT 'revenue_bank_payment' AS rule_name, * FROM revenue_bank_payment
    UNION ALL BY NAME SELECT 'revenue_disbursement' AS rule_name, * FROM revenue_disbursement
    UNION ALL BY NAME SELECT 'revenue_atm' AS rule_name, * FROM revenue_atm
    UNION ALL BY NAME SELECT 'revenue_direct_fees' AS rule_name, * FROM revenue_direct_fees
)
SELECT * REPLACE (
    ifnull(employee_vat, 0) AS employee_vat,
    ifnull(transaction_vat, 0) AS transaction_vat,
    ifnull(bank_vat, 0) AS bank_vat,
    coalesce(total_vat, bank_vat, 0) AS total_vat,
    ifnull(bank_fees, 0) AS bank_fees,
    if(rule_name = 'revenue_disbursement', employee_fees, 0) AS employee_fees,
    if(rule_name = 'revenue_disbursement', transaction_fees, 0) AS transaction_fees)
FROM stacked
