-- uses: latest_txns
SELECT walletdetailsid, created::DATE AS alert_date, max(velocity) AS peak_txns,
       first(created ORDER BY velocity DESC, created) AS peak_at, count(*) AS alert_txns
FROM (
    SELECT walletdetailsid, created,
           count(*) OVER (PARTITION BY walletdetailsid ORDER BY epoch_us(created)
                          RANGE 3599999999 PRECEDING) AS velocity
    FROM latest_txns
    WHERE walletdetailsid IS NOT NULL AND created IS NOT NULL
)
WHERE velocity >= 6
GROUP BY ALL
