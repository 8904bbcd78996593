-- uses: finite_txns
WITH activity AS (
    SELECT walletdetailsid, month_start, min(month_start) OVER (PARTITION BY walletdetailsid) AS cohort_month
    FROM finite_txns
    WHERE billable AND walletdetailsid IS NOT NULL AND created IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT walletdetailsid) AS cohort_wallets FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT walletdetailsid) AS active_wallets, cohort_wallets,
       active_wallets / cohort_wallets AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_wallets
