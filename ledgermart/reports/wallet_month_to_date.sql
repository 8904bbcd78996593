-- uses: latest_txns
SELECT id AS txn_key, walletdetailsid, month_start, row_number() OVER so_far AS txn_no,
       sum(ifnull(amount_cents, 0)) OVER so_far AS amount_to_date,
       sum(round(ifnull(service_fees, 0)::DECIMAL(38, 10), 2)) OVER so_far AS fees_to_date
FROM latest_txns
WHERE billable AND walletdetailsid IS NOT NULL AND created IS NOT NULL
WINDOW so_far AS (PARTITION BY walletdetailsid, month_start ORDER BY created, id)
