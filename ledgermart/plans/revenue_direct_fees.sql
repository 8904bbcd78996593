-- uses: finite_txns
WITH fees AS (
    SELECT id, txndetailsid, unnest(CASE txntype
        WHEN 'TransactionTypes_SEND_SME_SUBSCRIPTION_PAYMENT'
            THEN if(NOT isreversedflag, [ifnull(amount, 0)], [])
        WHEN 'TransactionTypes_SEND_P2P'
            THEN [if(transactiondomain = 'TransactionDomains_OFF_US'
                     AND interchangeaction ILIKE 'credit', interchange_amount, 0)]
        WHEN 'TransactionTypes_BILL_PAYMENT' THEN [service_fees]
        WHEN 'TransactionTypes_TOP_UP' THEN [service_fees]
        WHEN 'TransactionTypes_CREATE_VCN_FEES' THEN [amount]
        WHEN 'TransactionTypes_SEND_REDEEM_SME_INADVANCE_DEPOSIT'
            THEN [if(hasservicefees, service_fees, 0)]
        END) AS fee
    FROM finite_txns
    WHERE billable
)
SELECT id AS txn_key, txndetailsid, fee AS total_revenue_before_vat, fee AS total_revenue_after_vat
FROM fees
