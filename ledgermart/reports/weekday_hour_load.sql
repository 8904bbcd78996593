-- uses: txn_times
SELECT role_name, weekday_no, hour_no, count(DISTINCT id) AS txns,
       count(DISTINCT id) / (SELECT count(*) FROM txn_dim) AS txn_share
FROM txn_times
LEFT JOIN date_dim ON full_date = moment::DATE
LEFT JOIN time_dim ON full_time = strftime(moment, '%H:%M:00')
GROUP BY role_name, weekday_no, hour_no
