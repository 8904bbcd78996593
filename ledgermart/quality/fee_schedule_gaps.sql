WITH traffic AS (
    SELECT txntype, transactiondomain, count(*) AS txn_rows
    FROM txn_dim
    WHERE transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')
      AND txntype IN (
          'TransactionTypes_RECEIVE_P2P', 'TransactionTypes_ATM_CASH_OUT',
          'TransactionTypes_ATM_CASH_IN', 'TransactionTypes_RECEIVE_AGENT_CASH_IN',
          'TransactionTypes_RECEIVE_DEPOSIT', 'TransactionTypes_RECEIVE_EXPAYNET',
          'TransactionTypes_SEND_SME_DEPOSIT')
    GROUP BY ALL
)
SELECT t.txntype, t.transactiondomain, t.txn_rows,
       count(f.transactiontype) AS fee_rows,
       count(DISTINCT (f.amount, f.vat)) FILTER (f.transactiontype IS NOT NULL) AS distinct_fees,
       CASE WHEN fee_rows = 0 THEN 'missing'
            WHEN distinct_fees > 1 THEN 'conflicting'
            WHEN count(f.amount + f.vat) < fee_rows THEN 'incomplete'
            WHEN fee_rows > 1 THEN 'repeated'
            ELSE 'ok' END AS finding
FROM traffic t
LEFT JOIN network_fees f
       ON f.transactiontype = t.txntype AND f.transactiondomain = t.transactiondomain
GROUP BY t.txntype, t.transactiondomain, t.txn_rows
