-- uses: latest_txns
SELECT transactionreference,
       count(*) FILTER (contains(txntype, 'SEND')) AS sends,
       count(*) FILTER (contains(txntype, 'RECEIVE')) AS receives,
       ifnull(sum(amount_cents) FILTER (contains(txntype, 'SEND')), 0) AS sent,
       ifnull(sum(amount_cents) FILTER (contains(txntype, 'RECEIVE')), 0) AS received,
       CASE WHEN sends = 0 THEN 'no_send'
            WHEN receives = 0 THEN 'no_receive'
            WHEN sends + receives > 2 THEN 'several'
            WHEN sent <> received THEN 'amount_differs'
            ELSE 'balanced' END AS outcome
FROM latest_txns
WHERE billable AND transactiondomain = 'TransactionDomains_ON_US'
  AND transactionreference IS NOT NULL
  AND txntype IN ('TransactionTypes_SEND_P2P', 'TransactionTypes_RECEIVE_P2P')
GROUP BY transactionreference
