-- uses: finite_txns, charge_cost_table, charge_revenue_table
SELECT txntype, count(*) AS txn_rows,
       count(*) FILTER (costs) AS with_cost,
       count(*) FILTER (earns) AS with_revenue,
       count(*) FILTER (NOT costs AND NOT earns) AS uncharged,
       ifnull(sum(amount_cents) FILTER (NOT costs AND NOT earns), 0) AS uncharged_amount
FROM (
    SELECT *, id IN (SELECT txn_key FROM charge_cost_table) AS costs,
           id IN (SELECT txn_key FROM charge_revenue_table) AS earns
    FROM finite_txns
    WHERE billable
)
GROUP BY txntype
