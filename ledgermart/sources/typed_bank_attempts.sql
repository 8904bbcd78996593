-- Bank attempts paired with their batches, with their fee text read as numbers.
-- uses: fee_values
SELECT a.originaltransactionid,
       (SELECT fee FROM fee_values WHERE fee_text = a.corepayfees) AS processor_fee,
       (SELECT fee FROM fee_values WHERE fee_text = a.platformfees) AS platform_fee,
       (SELECT fee FROM fee_values WHERE fee_text = b.discount) AS batch_rebate,
       (SELECT fee FROM fee_values WHERE fee_text = b.vat) AS batch_factor
FROM bank_payment_txns a
LEFT JOIN bank_payments b USING (bankpaymentid)
