-- Disbursement rows with their fee text read as numbers.
-- uses: fee_values
SELECT *,
       (SELECT fee FROM fee_values WHERE fee_text = employeefees) AS employee_fee,
       (SELECT fee FROM fee_values WHERE fee_text = transactionfees) AS txn_fee,
       (SELECT fee FROM fee_values WHERE fee_text = employeefeesvat) AS employee_factor,
       (SELECT fee FROM fee_values WHERE fee_text = transactionfeesvat) AS txn_factor,
       (SELECT fee FROM fee_values WHERE fee_text = employeefeesdiscount) AS employee_rebate,
       (SELECT fee FROM fee_values WHERE fee_text = transactionfeesdiscount) AS txn_rebate
FROM disbursement_txns
