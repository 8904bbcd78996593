-- The keys that the fact can refer to, with the load that wrote them.
SELECT 'txns' AS relationship, id AS key_text, loaddate FROM txn_dim
UNION ALL SELECT 'wallets', id, loaddate FROM wallet_dim
UNION ALL SELECT 'clients', id, loaddate FROM client_dim
UNION ALL SELECT 'employees', id, loaddate FROM employee_dim
UNION ALL SELECT 'profiles', id, TIMESTAMP '-infinity' FROM profile_dim
UNION ALL SELECT 'date', date_id::VARCHAR, TIMESTAMP '-infinity' FROM date_dim
UNION ALL SELECT 'time', time_id::VARCHAR, TIMESTAMP '-infinity' FROM time_dim
