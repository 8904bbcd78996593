-- Plays the daily runs one after another; each row of runs has the mark that the run meets.
WITH RECURSIVE runs (clock, mark) AS (
    SELECT TIMESTAMP '2024-01-01 12:00:00', TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT clock + INTERVAL 1 DAY,
           if(EXISTS (FROM (SELECT DISTINCT loaddate FROM txn_dim)
                      WHERE loaddate > mark AND loaddate <= clock), clock + INTERVAL 3 HOUR, mark)
    FROM runs
    WHERE clock < TIMESTAMP '2025-02-01 12:00:00'
)
SELECT id AS txn_key, loaddate, amount, 'behind_mark' AS reason, mark AS blocking_mark
FROM txn_dim ASOF JOIN runs ON loaddate <= clock
WHERE loaddate <= mark
UNION ALL
SELECT id, loaddate, amount, 'no_loaddate', NULL FROM txn_dim WHERE loaddate IS NULL
