WITH keyed AS (
    SELECT t.id,
           (SELECT w.id FROM wallet_dim w
            WHERE w.walletid = t.walletdetailsid AND w.validfrom <= t.transaction_createdat_local
            ORDER BY w.validfrom DESC, w.id DESC LIMIT 1) AS then_id,
           (SELECT max(w.id) FROM wallet_dim w
            WHERE w.walletid = t.walletdetailsid AND w.currentflag) AS now_id
    FROM txn_dim t
)
SELECT k.id AS txn_key, a.id AS as_of_wallet_key, a.profileid AS as_of_profileid,
       c.id AS current_wallet_key, c.profileid AS current_profileid,
       ifnull(a.profileid <> c.profileid, false) AS profile_changed
FROM keyed k
LEFT JOIN wallet_dim a ON a.id = k.then_id
LEFT JOIN wallet_dim c ON c.id = k.now_id
