-- uses: current_payouts
SELECT month_start, missing_vats, count(*) AS detail_rows,
       sum(round(((fee1 + fee2) * (vat1 + vat2))::DECIMAL(38, 10), 2)) AS booked,
       sum(round((fee1 * vat1 + fee2 * vat2)::DECIMAL(38, 10), 2)) AS itemised,
       booked - itemised AS overstated
FROM (
    SELECT date_trunc('month', loaddate)::DATE AS month_start,
           (employee_factor IS NULL)::INT + (txn_factor IS NULL)::INT AS missing_vats,
           ifnull(employee_fee, 0) AS fee1, ifnull(txn_fee, 0) AS fee2,
           ifnull(employee_factor, 1) AS vat1, ifnull(txn_factor, 1) AS vat2
    FROM current_payouts
)
GROUP BY month_start, missing_vats
