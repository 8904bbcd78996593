-- uses: transaction_fact
SELECT f.txn_key, t.txndetailsid, t.txntype, t.transactiondomain, t.transactionstatus,
       w.walletid, w.partnerid, p.profile_name, c.clientid, c.clientname, c.industry,
       e.clientid AS employer_clientid, f.is_employee,
       created_on.full_date AS created_date, created_at.full_time AS created_time,
       modified_on.full_date AS modified_date, modified_at.full_time AS modified_time,
       committed_on.full_date AS commit_date, committed_at.full_time AS commit_time,
       f.amount, f.total_cost_before_vat, f.total_revenue_before_vat, f.total_cost_after_vat,
       f.total_revenue_after_vat, f.total_profit
FROM transaction_fact f
LEFT JOIN txn_dim t ON t.id = f.txn_key
LEFT JOIN wallet_dim w ON w.id = f.wallet_key
LEFT JOIN profile_dim p ON p.id = f.profile_key
LEFT JOIN client_dim c ON c.id = f.client_key
LEFT JOIN employee_dim e ON e.id = f.employee_key
LEFT JOIN date_dim created_on ON created_on.date_id = f.date_txn_created_key
LEFT JOIN time_dim created_at ON created_at.time_id = f.time_txn_created_key
LEFT JOIN date_dim modified_on ON modified_on.date_id = f.date_txn_modified_key
LEFT JOIN time_dim modified_at ON modified_at.time_id = f.time_txn_modified_key
LEFT JOIN date_dim committed_on ON committed_on.date_id = f.date_txn_commit_key
LEFT JOIN time_dim committed_at ON committed_at.time_id = f.time_txn_commit_key
