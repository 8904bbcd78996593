-- uses: finite_txns, scheduled_fees, typed_payouts
SELECT DISTINCT id AS txn_key, txndetailsid,
       listed AS network_processing_fees,
       net::DOUBLE AS total_fees_cost_before_vat,
       gross::DOUBLE AS total_fees_cost_after_vat,
       ifnull(employee_rebate, 0) AS employee_discount,
       ifnull(txn_rebate, 0) AS transaction_discount,
       ifnull(employee_rebate + txn_rebate, 0) AS discount,
       employee_discount + transaction_discount + net::DOUBLE AS total_cost_before_vat,
       employee_discount + transaction_discount + gross::DOUBLE AS total_cost_after_vat
FROM finite_txns
LEFT JOIN scheduled_fees USING (txntype, transactiondomain)
LEFT JOIN typed_payouts ON wallettransactionreference = transactionreference
WHERE billable AND txntype = 'TransactionTypes_SEND_SME_DEPOSIT'
