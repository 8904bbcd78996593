-- uses: fee_values
WITH texts AS (
    SELECT 'bank_payment_txns' AS table_name, banktxnid::VARCHAR AS row_key, column_name, raw_text
    FROM bank_payment_txns UNPIVOT (raw_text FOR column_name IN (corepayfees, platformfees))
    UNION ALL
    SELECT 'bank_payments', bankpaymentid, column_name, raw_text
    FROM bank_payments UNPIVOT (raw_text FOR column_name IN (discount, vat))
    UNION ALL
    SELECT 'disbursement_txns', disbursementtxnid::VARCHAR, column_name, raw_text
    FROM disbursement_txns UNPIVOT (raw_text FOR column_name IN (COLUMNS('fees')))
)
SELECT *, count(*) AS occurrences
FROM texts
ANTI JOIN fee_values ON fee_text = raw_text
GROUP BY ALL
