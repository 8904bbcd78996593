WITH periods AS (
    SELECT id, employee_mobile, employee_createdat_local AS since,
           ifnull(employee_deletedat_local, 'infinity') AS till
    FROM employee_dim
    WHERE since <= till
), counted AS (
    SELECT a.id, count(*) - 1 AS overlap_count
    FROM periods a
    JOIN periods b USING (employee_mobile)
    WHERE a.since <= b.till AND b.since <= a.till
    GROUP BY a.id
)
SELECT id AS employee_key, employee_mobile, overlap_count
FROM employee_dim
LEFT JOIN counted USING (id)
