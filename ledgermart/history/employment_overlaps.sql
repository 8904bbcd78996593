WITH periods AS (
    SELECT id, employee_mobile, clientid, employee_createdat_local AS since,
           ifnull(employee_deletedat_local, 'infinity') AS till
    FROM employee_dim
    WHERE since <= till
)
SELECT a.id AS first_key, b.id AS second_key, employee_mobile,
       greatest(a.since, b.since) AS overlap_start,
       nullif(least(a.till, b.till), 'infinity') AS overlap_end,
       ifnull(a.clientid = b.clientid, false) AS same_client
FROM periods a
JOIN periods b USING (employee_mobile)
WHERE a.id < b.id AND a.since <= b.till AND b.since <= a.till
