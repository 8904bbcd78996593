-- uses: latest_txns, current_payouts
WITH ledger AS (
    SELECT transactionreference, count(*) AS booked_rows, sum(amount_cents) AS booked
    FROM latest_txns
    WHERE billable
      AND txntype IN ('TransactionTypes_SEND_SME_DEPOSIT', 'TransactionTypes_SEND_SME_PAYROLL_DEPOSIT')
    GROUP BY ALL
), paid_out AS (
    SELECT wallettransactionreference AS transactionreference, count(*) AS paid_rows,
           sum(round(TRY_CAST(amount AS DECIMAL(38, 10)), 2)) AS paid
    FROM current_payouts
    GROUP BY ALL
)
SELECT transactionreference, ifnull(booked_rows, 0) AS txns, ifnull(paid_rows, 0) AS payouts,
       ifnull(booked, 0) AS ledger_amount, ifnull(paid, 0) AS payout_amount,
       CASE WHEN txns = 0 THEN 'no_txn'
            WHEN payouts = 0 THEN 'no_payout'
            WHEN txns + payouts > 2 THEN 'several'
            WHEN ledger_amount <> payout_amount THEN 'amount_differs' END AS outcome
FROM ledger
FULL JOIN paid_out USING (transactionreference)
WHERE transactionreference IS NOT NULL AND outcome IS NOT NULL
