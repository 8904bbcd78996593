-- The network's fee schedule, rounded to cents before and after VAT.
SELECT transactiontype AS txntype, transactiondomain, amount::DOUBLE AS listed,
       round(amount, 2) AS net, round(amount::DECIMAL(28, 4) * vat, 2) AS gross
FROM network_fees
