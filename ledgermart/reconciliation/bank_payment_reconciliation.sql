-- uses: latest_txns, current_bank_attempts
WITH ledger AS (
    SELECT txndetailsid, id AS txn_key, amount_cents AS ledger_amount
    FROM latest_txns
    WHERE billable AND txntype = 'TransactionTypes_SEND_BANK_PAYMENT'
), bank AS (
    SELECT originaltransactionid AS txndetailsid, count(*) AS tries,
           sum(round(TRY_CAST(amount AS DECIMAL(38, 10)), 2)) AS bank_amount
    FROM current_bank_attempts
    GROUP BY ALL
)
SELECT txndetailsid, txn_key, ledger_amount, ifnull(tries, 0) AS attempts, bank_amount,
       CASE WHEN txn_key IS NULL THEN 'no_txn'
            WHEN tries IS NULL THEN 'no_attempt'
            WHEN tries > 1 THEN 'several_attempts'
            WHEN ledger_amount = bank_amount THEN 'matched'
            ELSE 'amount_differs' END AS outcome
FROM ledger
FULL JOIN bank USING (txndetailsid)
WHERE txndetailsid IS NOT NULL
