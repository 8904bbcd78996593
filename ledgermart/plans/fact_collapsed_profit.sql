-- uses: merged_charge_pairs
SELECT txn_key, wallet_key, client_key, employee_key, profile_key, merged_pairs,
       round((merged_pairs * margin)::DECIMAL(38, 10), 2) AS total_profit,
       round(margin::DECIMAL(38, 10), 2) AS collapsed_profit,
       total_profit - collapsed_profit AS overstated
FROM (SELECT *, ifnull(revenue, 0) - ifnull(cost, 0) AS margin FROM merged_charge_pairs)
