WITH counts AS (
    SELECT column_name, key_value, count(*) AS value_rows
    FROM txn_dim
    UNPIVOT (key_value FOR column_name IN (txndetailsid, walletdetailsid, transactionreference, txntype))
    GROUP BY ALL
)
SELECT column_name,
       (row_number() OVER (col ORDER BY value_rows DESC, key_value))::INT AS value_rank,
       key_value, value_rows,
       value_rows / (SELECT count(*) FROM txn_dim) AS value_share,
       ((SELECT count(*) FROM txn_dim) - sum(value_rows) OVER col)::BIGINT AS null_rows,
       count(*) OVER col AS distinct_values,
       count(*) FILTER (value_rows > 1) OVER col AS repeated_values
FROM counts
WINDOW col AS (PARTITION BY column_name)
QUALIFY value_rank <= 10
