SELECT id AS txn_key, txndetailsid, txntype, transactionstatus, amount,
       transaction_modifiedat_local,
       count(*) OVER txn AS versions,
       min(loaddate) OVER txn AS first_loaddate
FROM txn_dim
WINDOW txn AS (PARTITION BY txndetailsid, if(txndetailsid IS NULL, id, NULL))
QUALIFY row_number() OVER (txn ORDER BY transaction_modifiedat_local DESC NULLS LAST, id DESC) = 1
