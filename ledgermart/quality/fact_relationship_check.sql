-- uses: fact_references, dimension_parents
WITH used AS (SELECT relationship, key_text, count(key_text) AS uses FROM fact_references GROUP BY ALL),
     held AS (SELECT relationship, key_text, count(*) AS holders FROM dimension_parents GROUP BY ALL)
SELECT relationship,
       ifnull(sum(uses), 0)::BIGINT AS reference_count,
       count(holders) FILTER (uses > 0) AS parents_used,
       count(holders) FILTER (uses IS NULL) AS parents_unused,
       ifnull(max(uses), 0) AS max_references,
       ifnull(sum(uses) FILTER (holders IS NULL), 0)::BIGINT AS orphan_references,
       count(*) FILTER (holders > 1) AS repeated_parents,
       orphan_references = 0 AND repeated_parents = 0 AS passed
FROM used
FULL JOIN held USING (relationship, key_text)
GROUP BY relationship
