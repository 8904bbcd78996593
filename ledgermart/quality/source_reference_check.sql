WITH wallets AS (FROM wallet_dim WHERE currentflag),
children AS (
    SELECT 'txn_wallet' AS link_name, walletdetailsid IS NULL AS is_null,
           (SELECT count(*) FROM wallets WHERE walletid = walletdetailsid) AS parents
    FROM txn_dim
    UNION ALL
    SELECT 'wallet_profile', profileid IS NULL OR partnerid IS NULL,
           (SELECT count(*) FROM profile_dim p
            WHERE p.walletprofileid = w.profileid AND p.partnerid = w.partnerid)
    FROM wallets w
    UNION ALL
    SELECT 'employee_wallet', employee_mobile IS NULL,
           (SELECT count(*) FROM wallets WHERE walletnumber = employee_mobile)
    FROM employee_dim
    UNION ALL
    SELECT 'bank_txn', originaltransactionid IS NULL,
           (SELECT count(*) FROM txn_dim WHERE txndetailsid = originaltransactionid)
    FROM bank_payment_txns
    UNION ALL
    SELECT 'bank_batch', bankpaymentid IS NULL,
           (SELECT count(*) FROM bank_payments b WHERE b.bankpaymentid = a.bankpaymentid)
    FROM bank_payment_txns a
    UNION ALL
    SELECT 'disbursement_txn', wallettransactionreference IS NULL,
           (SELECT count(*) FROM txn_dim WHERE transactionreference = wallettransactionreference)
    FROM disbursement_txns
)
SELECT link_name, count(is_null) AS child_rows,
       count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND parents = 0) AS orphan_rows,
       count(*) FILTER (parents = 1) AS single_rows,
       count(*) FILTER (parents > 1) AS multiple_rows,
       ifnull(max(parents), 0) AS max_parents
FROM unnest(['txn_wallet', 'wallet_profile', 'employee_wallet', 'bank_txn', 'bank_batch',
             'disbursement_txn']) links (link_name)
LEFT JOIN children USING (link_name)
GROUP BY link_name
