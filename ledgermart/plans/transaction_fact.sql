-- uses: merged_charge_pairs, run_clock
WITH rounded AS (
    SELECT *,
           [round(ifnull(x, 0)::DECIMAL(38, 10), 2) FOR x IN [
               cost, revenue, gross_cost, gross_revenue,
               merged_pairs * (ifnull(revenue, 0) - ifnull(cost, 0))]] AS money,
           [strlen(x) || '|' || x
            FOR x IN [txn_key, wallet_key, employee_key, profile_key, client_key]]
               || [date_txn_modified_key, time_txn_modified_key, date_txn_created_key,
                   time_txn_created_key, date_txn_commit_key, time_txn_commit_key]::VARCHAR[]
               || [cost + 0, revenue + 0, gross_cost + 0, gross_revenue + 0]::VARCHAR[] AS grain
    FROM merged_charge_pairs
)
SELECT md5(array_to_string([ifnull(x, '') FOR x IN grain], '|')) AS id,
       COLUMNS('_key$'), is_employee, amount,
       money[1] AS total_cost_before_vat, money[2] AS total_revenue_before_vat,
       money[3] AS total_cost_after_vat, money[4] AS total_revenue_after_vat,
       money[5] AS total_profit,
       (SELECT clock + INTERVAL 3 HOUR FROM run_clock) AS loaddate
FROM rounded
