-- uses: finite_txns
SELECT id AS txn_key, txndetailsid,
       if(hasservicefees AND interchangeaction ILIKE 'credit',
          interchange_amount + service_fees, ifnull(service_fees, 0)) AS total_revenue_before_vat,
       total_revenue_before_vat AS total_revenue_after_vat
FROM finite_txns
WHERE billable AND txntype IN (
    'TransactionTypes_ATM_CASH_OUT', 'TransactionTypes_ATM_CASH_IN',
    'TransactionTypes_ATM_CASH_OUT_REVERSAL', 'TransactionTypes_ATM_CASH_IN_REVERSAL')
