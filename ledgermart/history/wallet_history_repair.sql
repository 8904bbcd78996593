SELECT id AS wallet_key, walletid, (row_number() OVER wallet)::INT AS version_no, validfrom,
       lead(validfrom) OVER wallet AS validto,
       lead(id) OVER wallet IS NULL AS is_current,
       ifnull(currentflag <> is_current, true) AS flag_was_wrong
FROM wallet_dim
WHERE walletid IS NOT NULL
WINDOW wallet AS (PARTITION BY walletid ORDER BY validfrom NULLS FIRST, id)
