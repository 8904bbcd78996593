-- Transaction versions with NaN and infinity as null, and whether they are billable.
SELECT * REPLACE (
           CASE WHEN isfinite(amount) THEN amount END AS amount,
           CASE WHEN isfinite(service_fees) THEN service_fees END AS service_fees,
           CASE WHEN isfinite(interchange_amount) THEN interchange_amount END AS interchange_amount
       ),
       transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')
           AS billable,
       transaction_createdat_local AS created,
       date_trunc('month', transaction_createdat_local)::DATE AS month_start,
       round(TRY_CAST(amount AS DECIMAL(38, 10)), 2) AS amount_cents,
       round(TRY_CAST(interchange_amount AS DECIMAL(38, 10)), 2) AS interchange_cents
FROM txn_dim
