-- uses: dated_fact
SELECT industry, count(DISTINCT txn_key) AS txns,
       count(DISTINCT txn_key) FILTER (is_employee) AS employee_txns,
       count(DISTINCT employee_key) AS employees,
       employee_txns / txns AS employee_share,
       sum(row_revenue) AS revenue,
       ifnull(sum(row_revenue) FILTER (is_employee), 0) AS employee_revenue
FROM dated_fact f
JOIN client_dim c ON c.id = f.client_key AND c.currentflag
GROUP BY industry
