-- The disbursement rows that have no unreadable fee, with their fees as numbers.
-- uses: typed_payouts
SELECT disbursementtxnid, wallettransactionreference, amount,
       employee_fee AS employeefees, txn_fee AS transactionfees,
       employee_factor AS employeefeesvat, txn_factor AS transactionfeesvat,
       employee_rebate AS employeefeesdiscount, txn_rebate AS transactionfeesdiscount, loaddate
FROM typed_payouts p
WHERE list_count([employee_fee, txn_fee, employee_factor, txn_factor, employee_rebate, txn_rebate])
    = list_count([p.employeefees, p.transactionfees, p.employeefeesvat, p.transactionfeesvat,
                  p.employeefeesdiscount, p.transactionfeesdiscount])
