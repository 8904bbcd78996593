-- uses: latest_txns
SELECT *, earned - paid AS net,
       sum(earned - paid) OVER (PARTITION BY date_trunc('month', commit_date) ORDER BY commit_date)
           AS month_to_date_net
FROM (
    SELECT transaction_commitat_local::DATE AS commit_date,
           count(*) FILTER (interchangeaction ILIKE 'debit') AS debits,
           count(*) FILTER (interchangeaction ILIKE 'credit') AS credits,
           ifnull(sum(interchange_cents) FILTER (interchangeaction ILIKE 'debit'), 0) AS paid,
           ifnull(sum(interchange_cents) FILTER (interchangeaction ILIKE 'credit'), 0) AS earned
    FROM latest_txns
    WHERE billable AND transactiondomain = 'TransactionDomains_OFF_US'
      AND transaction_commitat_local IS NOT NULL AND lower(interchangeaction) IN ('debit', 'credit')
    GROUP BY ALL
)
