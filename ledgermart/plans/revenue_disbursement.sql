-- uses: finite_txns, typed_payouts
SELECT DISTINCT id AS txn_key, txndetailsid,
       ifnull(employee_factor, 0) AS employee_vat,
       ifnull(txn_factor, 0) AS transaction_vat,
       employee_vat + transaction_vat AS total_vat,
       if(contains(txntype, 'PAYROLL'), employee_fee, ifnull(employee_fee, 0)) AS employee_fees,
       if(contains(txntype, 'PAYROLL'), txn_fee, ifnull(txn_fee, 0)) AS transaction_fees,
       ifnull(employee_fee, 0) + ifnull(txn_fee, 0) AS total_revenue_before_vat,
       total_revenue_before_vat * (ifnull(employee_factor, 1) + ifnull(txn_factor, 1))
           AS total_revenue_after_vat
FROM finite_txns
LEFT JOIN typed_payouts ON wallettransactionreference = transactionreference
WHERE billable
  AND txntype IN ('TransactionTypes_SEND_SME_DEPOSIT', 'TransactionTypes_SEND_SME_PAYROLL_DEPOSIT')
