-- uses: txn_clients
SELECT *
FROM (
    SELECT id AS txn_key,
           (SELECT count(*) FROM txn_dim v WHERE v.txndetailsid = t.txndetailsid) AS versions,
           (SELECT count(*) FROM wallet_dim WHERE currentflag AND walletid = t.walletdetailsid)
               AS wallet_rows,
           (SELECT count(*) FROM client_dim WHERE clientid = t.client_ref) AS client_rows,
           (SELECT count(*) FROM network_fees f
            WHERE f.transactiontype = t.txntype AND f.transactiondomain = t.transactiondomain)
               AS fee_rows,
           (SELECT count(*) FROM bank_payment_txns WHERE originaltransactionid = t.txndetailsid)
               AS bank_rows,
           (SELECT count(*) FROM disbursement_txns
            WHERE wallettransactionreference = t.transactionreference) AS disbursement_rows
    FROM txn_clients t
)
WHERE greatest(versions, wallet_rows, client_rows, fee_rows, bank_rows, disbursement_rows) > 1
