-- uses: latest_txns
WITH kept AS (FROM latest_txns WHERE billable),
paired AS (
    SELECT r.id AS reversal_key, o.id AS original_key, r.created, r.amount = o.amount AS in_full,
           date_diff('microsecond', o.created, r.created) / 1e6 AS delay_seconds
    FROM kept r
    LEFT JOIN kept o ON o.txntype || '_REVERSAL' = r.txntype
                    AND o.transactionreference = r.transactionreference
                    AND o.created <= r.created
    WHERE r.txntype IN ('TransactionTypes_ATM_CASH_OUT_REVERSAL', 'TransactionTypes_ATM_CASH_IN_REVERSAL')
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.created DESC, o.id DESC) = 1
)
SELECT reversal_key, original_key, delay_seconds,
       CASE WHEN original_key IS NULL THEN 'no_original'
            WHEN row_number() OVER (PARTITION BY original_key ORDER BY created, reversal_key) > 1
                THEN 'repeated'
            WHEN in_full THEN 'full'
            ELSE 'amount_differs' END AS outcome
FROM paired
