-- uses: txn_times
SELECT 'date_dim' AS dimension_name, role_name, strftime(moment, '%Y-%m-%d') AS missing_value,
       count(*) AS txn_rows
FROM txn_times ANTI JOIN date_dim ON full_date = moment::DATE
WHERE moment IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'time_dim', role_name, strftime(moment, '%H:%M:00'), count(*)
FROM txn_times ANTI JOIN time_dim ON full_time = strftime(moment, '%H:%M:00')
WHERE moment IS NOT NULL
GROUP BY ALL
