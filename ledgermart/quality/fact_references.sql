-- A row for each foreign key of each fact row, and a blank one that keeps each key listed.
-- uses: transaction_fact
SELECT column_name, key_text, in_fact,
       if(contains(column_name, '_txn_'), left(column_name, 4), replace(column_name, '_key', 's'))
           AS relationship
FROM (SELECT true AS in_fact, COLUMNS('_key$')::VARCHAR FROM transaction_fact
      UNION ALL BY NAME SELECT false AS in_fact)
UNPIVOT INCLUDE NULLS (key_text FOR column_name IN (COLUMNS('_key$')))
