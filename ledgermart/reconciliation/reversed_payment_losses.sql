-- uses: latest_txns, typed_bank_attempts
SELECT month_start, flag_state, count(*) AS txns,
       sum(round(spent::DECIMAL(38, 10), 2)) AS cost,
       sum(round(forgone::DECIMAL(38, 10), 2)) AS forgone_revenue
FROM (
    SELECT id, month_start, if(isreversedflag, 'reversed', 'unknown') AS flag_state,
           max(ifnull(processor_fee, 0) + ifnull(batch_rebate, 0)) AS spent,
           max(ifnull(platform_fee, 0)) AS forgone
    FROM latest_txns
    LEFT JOIN typed_bank_attempts ON originaltransactionid = txndetailsid
    WHERE billable AND txntype = 'TransactionTypes_SEND_BANK_PAYMENT' AND ifnull(isreversedflag, true)
    GROUP BY ALL
)
GROUP BY ALL
