-- uses: latest_txns, run_clock
WITH prices AS (
    SELECT DISTINCT *, ifnull(endedat, (SELECT clock FROM run_clock)) AS valid_to
    FROM processing_prices
), charged AS (
    SELECT month_start, txntype, transactiontype IS NOT NULL AS priced, entity, protocol, price,
           count(*) OVER (PARTITION BY id) AS matches
    FROM latest_txns
    LEFT JOIN prices ON transactiontype = txntype AND createdat <= created AND created <= valid_to
    WHERE billable AND created IS NOT NULL AND txntype IN (SELECT transactiontype FROM prices)
)
SELECT month_start, txntype, priced, entity, protocol, count(*) AS charges,
       ifnull(sum(price) FILTER (isfinite(price)), 0) AS cost,
       count(*) FILTER (matches > 1) AS overlapping_charges
FROM charged
GROUP BY ALL
