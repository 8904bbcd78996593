-- Each bank attempt's distinct rows of greatest loaddate.
SELECT DISTINCT *
FROM bank_payment_txns
QUALIFY rank() OVER (PARTITION BY banktxnid ORDER BY loaddate DESC NULLS LAST) = 1
