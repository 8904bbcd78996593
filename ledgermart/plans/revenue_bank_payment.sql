-- uses: finite_txns, typed_bank_attempts
SELECT DISTINCT id AS txn_key, txndetailsid,
       ifnull(batch_factor, 0) AS bank_vat,
       ifnull(platform_fee, 0) AS bank_fees,
       bank_fees AS total_revenue_before_vat,
       bank_fees * ifnull(batch_factor, 1) AS total_revenue_after_vat
FROM finite_txns
LEFT JOIN typed_bank_attempts ON originaltransactionid = txndetailsid
WHERE billable AND NOT isreversedflag AND txntype = 'TransactionTypes_SEND_BANK_PAYMENT'
