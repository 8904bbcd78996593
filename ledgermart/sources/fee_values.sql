-- Every readable fee text of the operational tables, with its value.
SELECT DISTINCT fee_text, TRY_CAST(trim(fee_text) AS DOUBLE) AS fee
FROM (
    SELECT unnest([corepayfees, platformfees]) AS fee_text FROM bank_payment_txns
    UNION
    SELECT unnest([discount, vat]) FROM bank_payments
    UNION
    SELECT unnest([employeefees, transactionfees, employeefeesvat, transactionfeesvat,
                   employeefeesdiscount, transactionfeesdiscount])
    FROM disbursement_txns
)
WHERE regexp_full_match(fee_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(fee)
