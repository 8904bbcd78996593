-- uses: finite_txns, scheduled_fees
SELECT DISTINCT id AS txn_key, txndetailsid,
       listed AS network_processing_fees,
       net::DOUBLE AS total_fees_cost_before_vat,
       gross::DOUBLE AS total_fees_cost_after_vat,
       if(interchangeaction ILIKE 'debit', net + interchange_cents, net)::DOUBLE
           AS total_cost_before_vat,
       if(interchangeaction ILIKE 'debit', gross + interchange_cents, net)::DOUBLE
           AS total_cost_after_vat
FROM finite_txns
JOIN scheduled_fees USING (txntype, transactiondomain)
WHERE billable AND txntype IN (
    'TransactionTypes_RECEIVE_P2P', 'TransactionTypes_ATM_CASH_OUT', 'TransactionTypes_ATM_CASH_IN',
    'TransactionTypes_RECEIVE_AGENT_CASH_IN', 'TransactionTypes_RECEIVE_DEPOSIT',
    'TransactionTypes_RECEIVE_EXPAYNET')
