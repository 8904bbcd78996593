-- uses: merged_charge_pairs, latest_txns
WITH counted AS (
    SELECT txn_key, ifnull(revenue, 0) - ifnull(cost, 0) AS margin,
           round((merged_pairs * margin)::DECIMAL(38, 10), 2) AS booked,
           round(margin::DECIMAL(38, 10), 2) AS once,
           row_number() OVER (PARTITION BY txn_key, cost, revenue, gross_cost, gross_revenue) > 1
               AS is_copy
    FROM merged_charge_pairs
)
SELECT latest.month_start, count(DISTINCT latest.id) AS txns, sum(booked) AS booked_profit,
       sum(booked - once) AS from_repeated_lines,
       sum(if(is_copy, once, 0)) AS from_repeated_keys,
       sum(if(NOT is_copy AND t.id <> latest.id, once, 0)) AS from_old_versions,
       sum(if(NOT is_copy AND t.id = latest.id, once, 0)) AS remaining_profit
FROM counted
JOIN txn_dim t ON t.id = txn_key
JOIN latest_txns latest
  ON ifnull('t' || t.txndetailsid, 'v' || t.id) = ifnull('t' || latest.txndetailsid, 'v' || latest.id)
GROUP BY ALL
