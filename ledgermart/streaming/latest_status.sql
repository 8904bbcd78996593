-- uses: finite_txns, latest_txns
SELECT txndetailsid, id AS txn_key, transactionstatus, isreversedflag, transaction_modifiedat_local,
       versions, ever_billable
FROM latest_txns
JOIN (
    SELECT txndetailsid, count(*) AS versions, count(*) FILTER (billable) > 0 AS ever_billable
    FROM finite_txns
    GROUP BY ALL
) USING (txndetailsid)
