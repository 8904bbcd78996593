-- uses: finite_txns, transaction_fact
WITH source_side AS (
    SELECT created::DATE AS created_date, count(*) AS source_rows,
           ifnull(sum(amount_cents), 0) AS source_amount
    FROM finite_txns
    GROUP BY ALL
), fact_side AS (
    SELECT t.created::DATE AS fact_date, count(*) AS fact_rows, count(DISTINCT txn_key) AS fact_txns,
           ifnull(sum(round(TRY_CAST(f.amount AS DECIMAL(38, 10)), 2)), 0) AS fact_amount
    FROM transaction_fact f
    JOIN finite_txns t ON t.id = f.txn_key
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_date), fact_amount - source_amount AS excess_amount
FROM source_side
JOIN fact_side ON fact_date IS NOT DISTINCT FROM created_date
