-- uses: fact_references, dimension_parents
WITH judged AS (
    SELECT r.*, unnest(['present', 'restored']) AS parents,
           r.key_text IS NOT NULL AND NOT unnest([
               p.key_text IS NOT NULL, ifnull(p.loaddate <= TIMESTAMP '2024-04-01', false)]) AS orphan
    FROM fact_references r
    LEFT JOIN dimension_parents p ON p.relationship = r.relationship AND p.key_text = r.key_text
)
SELECT parents, column_name,
       count(*) FILTER (in_fact AND key_text IS NULL) AS null_rows,
       count(*) FILTER (orphan) AS orphan_rows,
       count(DISTINCT key_text) FILTER (orphan) AS orphan_keys,
       min(key_text) FILTER (orphan) AS smallest_orphan
FROM judged
GROUP BY ALL
