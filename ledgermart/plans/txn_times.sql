-- A row for each of a transaction version's three times.
SELECT id,
       unnest(['created', 'modified', 'commit']) AS role_name,
       unnest([transaction_createdat_local, transaction_modifiedat_local,
               transaction_commitat_local]) AS moment
FROM txn_dim
