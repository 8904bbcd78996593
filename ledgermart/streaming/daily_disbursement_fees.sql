-- uses: typed_payouts
SELECT first_load_date, count(*) AS payouts, sum(newest_fee) AS fees,
       count(*) FILTER (loads > 1) AS resent_payouts
FROM (
    SELECT min(loaddate)::DATE AS first_load_date, count(DISTINCT loaddate) AS loads,
           first(fee ORDER BY loaddate DESC, fee DESC) AS newest_fee
    FROM (
        SELECT *, round((ifnull(employee_fee, 0) + ifnull(txn_fee, 0))::DECIMAL(38, 10), 2) AS fee
        FROM typed_payouts
        WHERE loaddate IS NOT NULL
    )
    GROUP BY disbursementtxnid
)
GROUP BY ALL
