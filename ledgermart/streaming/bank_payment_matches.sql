-- uses: finite_txns
SELECT DISTINCT id AS txn_key, banktxnid,
       date_diff('microsecond', created, createdat) / 1e6 AS delay_seconds
FROM finite_txns
LEFT JOIN bank_payment_txns
       ON originaltransactionid = txndetailsid
      AND createdat >= created AND createdat <= created + INTERVAL 24 HOUR
WHERE billable AND txntype = 'TransactionTypes_SEND_BANK_PAYMENT' AND created IS NOT NULL
