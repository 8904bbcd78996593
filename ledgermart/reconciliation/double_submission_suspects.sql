-- uses: latest_txns
SELECT id AS txn_key, lag(id) OVER alike AS previous_key, walletdetailsid, amount,
       date_diff('microsecond', lag(created) OVER alike, created) / 1e6 AS gap_seconds
FROM latest_txns
WHERE billable AND amount > 0
  AND walletdetailsid IS NOT NULL AND txntype IS NOT NULL AND created IS NOT NULL
WINDOW alike AS (PARTITION BY walletdetailsid, txntype, amount ORDER BY created, id)
QUALIFY gap_seconds <= 60
