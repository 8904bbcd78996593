-- uses: txn_clients
SELECT t.id AS txn_key, w.id AS wallet_key, e.id AS employee_key, p.id AS profile_key,
       c.id AS client_key,
       d1.date_id AS date_txn_modified_key, m1.time_id AS time_txn_modified_key,
       d2.date_id AS date_txn_created_key, m2.time_id AS time_txn_created_key,
       d3.date_id AS date_txn_commit_key, m3.time_id AS time_txn_commit_key,
       c.id IS NOT NULL AND e.id IS NOT NULL AS is_employee
FROM txn_clients t
LEFT JOIN client_dim c ON c.clientid = t.client_ref
LEFT JOIN (FROM wallet_dim WHERE currentflag) w ON w.walletid = t.walletdetailsid
LEFT JOIN profile_dim p ON p.walletprofileid = w.profileid AND p.partnerid = w.partnerid
LEFT JOIN employee_dim e
       ON e.employee_mobile = w.walletnumber
      AND e.employee_createdat_local <= t.transaction_createdat_local
      AND e.employee_deletedat_local >= t.transaction_createdat_local
LEFT JOIN date_dim d1 ON d1.full_date = t.transaction_modifiedat_local::DATE
LEFT JOIN date_dim d2 ON d2.full_date = t.transaction_createdat_local::DATE
LEFT JOIN date_dim d3 ON d3.full_date = t.transaction_commitat_local::DATE
LEFT JOIN time_dim m1 ON m1.full_time = strftime(t.transaction_modifiedat_local, '%H:%M:00')
LEFT JOIN time_dim m2 ON m2.full_time = strftime(t.transaction_createdat_local, '%H:%M:00')
LEFT JOIN time_dim m3 ON m3.full_time = strftime(t.transaction_commitat_local, '%H:%M:00')
