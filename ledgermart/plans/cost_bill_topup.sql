-- uses: finite_txns
SELECT id AS txn_key, txndetailsid,
       if(transactiondomain = 'TransactionDomains_OFF_US', service_fees / 2, 0)
           AS total_cost_before_vat,
       total_cost_before_vat AS total_cost_after_vat
FROM finite_txns
WHERE billable AND txntype IN ('TransactionTypes_BILL_PAYMENT', 'TransactionTypes_TOP_UP')
