-- uses: finite_txns, typed_bank_attempts, run_clock
WITH prices AS (
    SELECT *, ifnull(endedat, (SELECT clock FROM run_clock)) AS valid_to FROM processing_prices
)
SELECT DISTINCT id AS txn_key, txndetailsid,
       ifnull(processor_fee, 0) AS corepay_fees,
       ifnull(batch_rebate, 0) AS discount,
       entity, protocol, price,
       corepay_fees + discount AS total_cost_before_vat,
       corepay_fees + discount AS total_cost_after_vat
FROM finite_txns
LEFT JOIN typed_bank_attempts ON originaltransactionid = txndetailsid
LEFT JOIN prices ON transactiontype = txntype AND createdat <= created AND created <= valid_to
WHERE billable AND txntype = 'TransactionTypes_SEND_BANK_PAYMENT'
