WITH all_rows AS (
    SELECT 'txn_dim' AS table_name, to_json(t) AS content, loaddate FROM txn_dim t
    UNION ALL SELECT 'wallet_dim', to_json(t), loaddate FROM wallet_dim t
    UNION ALL SELECT 'employee_dim', to_json(t), loaddate FROM employee_dim t
    UNION ALL SELECT 'client_dim', to_json(t), loaddate FROM client_dim t
    UNION ALL SELECT 'profile_dim', to_json(t), NULL FROM profile_dim t
    UNION ALL SELECT 'date_dim', to_json(t), NULL FROM date_dim t
    UNION ALL SELECT 'time_dim', to_json(t), NULL FROM time_dim t
    UNION ALL SELECT 'network_fees', to_json(t), NULL FROM network_fees t
    UNION ALL SELECT 'processing_prices', to_json(t), NULL FROM processing_prices t
    UNION ALL SELECT 'bank_payment_txns', to_json(t), loaddate FROM bank_payment_txns t
    UNION ALL SELECT 'bank_payments', to_json(t), loaddate FROM bank_payments t
    UNION ALL SELECT 'disbursement_txns', to_json(t), loaddate FROM disbursement_txns t
)
SELECT table_name,
       if(regexp_matches(table_name, '^(bank|disbursement)'), 'operational', 'dimensions')
           AS source_group,
       count(content) AS row_count,
       row_count - count(DISTINCT content) AS repeated_rows,
       max(loaddate) AS newest_loaddate,
       count(*) FILTER (json_type(content, '$.loaddate') = 'NULL') AS null_loaddates
FROM unnest(['txn_dim', 'wallet_dim', 'employee_dim', 'client_dim', 'profile_dim', 'date_dim',
             'time_dim', 'network_fees', 'processing_prices', 'bank_payment_txns', 'bank_payments',
             'disbursement_txns']) declared (table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
