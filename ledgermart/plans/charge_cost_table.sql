-- uses: cost_network_fees, cost_bill_topup, cost_bank_payment, cost_sme_deposit
SELECT 'cost_network_fees' AS rule_name, *, 0::DOUBLE AS corepay_fees,
       0 AS employee_discount, 0 AS transaction_discount, 0 AS discount, 0 AS price
FROM cost_network_fees
UNION ALL BY NAME
SELECT 'cost_bill_topup' AS rule_name, *, 0 AS network_processing_fees, 0 AS corepay_fees,
       0 AS total_fees_cost_before_vat, 0 AS total_fees_cost_after_vat,
       0 AS employee_discount, 0 AS transaction_discount, 0 AS discount, 0 AS price
FROM cost_bill_topup
UNION ALL BY NAME
SELECT 'cost_bank_payment' AS rule_name, *, 0 AS network_processing_fees,
       corepay_fees AS total_fees_cost_before_vat, corepay_fees AS total_fees_cost_after_vat,
       0 AS employee_discount, 0 AS transaction_discount
FROM cost_bank_payment
UNION ALL BY NAME
SELECT 'cost_sme_deposit' AS rule_name, *, 0 AS corepay_fees
FROM cost_sme_deposit
