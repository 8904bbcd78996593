-- The latest version of each transaction.
-- uses: finite_txns
SELECT *
FROM finite_txns
QUALIFY txndetailsid IS NULL OR row_number() OVER (
    PARTITION BY txndetailsid ORDER BY transaction_modifiedat_local DESC NULLS LAST, id DESC) = 1
