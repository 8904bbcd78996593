"""Transaction type, status and domain codes, exactly as stored in the wallet ledger."""

SEND_P2P = "TransactionTypes_SEND_P2P"
RECEIVE_P2P = "TransactionTypes_RECEIVE_P2P"
ATM_CASH_OUT = "TransactionTypes_ATM_CASH_OUT"
ATM_CASH_IN = "TransactionTypes_ATM_CASH_IN"
ATM_CASH_OUT_REVERSAL = "TransactionTypes_ATM_CASH_OUT_REVERSAL"
ATM_CASH_IN_REVERSAL = "TransactionTypes_ATM_CASH_IN_REVERSAL"
RECEIVE_AGENT_CASH_IN = "TransactionTypes_RECEIVE_AGENT_CASH_IN"
RECEIVE_DEPOSIT = "TransactionTypes_RECEIVE_DEPOSIT"
RECEIVE_EXPAYNET = "TransactionTypes_RECEIVE_EXPAYNET"
BILL_PAYMENT = "TransactionTypes_BILL_PAYMENT"
TOP_UP = "TransactionTypes_TOP_UP"
SEND_BANK_PAYMENT = "TransactionTypes_SEND_BANK_PAYMENT"
SEND_SME_DEPOSIT = "TransactionTypes_SEND_SME_DEPOSIT"
SEND_SME_PAYROLL_DEPOSIT = "TransactionTypes_SEND_SME_PAYROLL_DEPOSIT"
SEND_SME_SUBSCRIPTION_PAYMENT = "TransactionTypes_SEND_SME_SUBSCRIPTION_PAYMENT"
SEND_REDEEM_SME_INADVANCE_DEPOSIT = "TransactionTypes_SEND_REDEEM_SME_INADVANCE_DEPOSIT"
CREATE_VCN_FEES = "TransactionTypes_CREATE_VCN_FEES"

POSTED = "TransactionStatus_POSTED"
PENDING_ADVICE = "TransactionStatus_PENDING_ADVICE"
FAILED = "TransactionStatus_FAILED"
EXPIRED = "TransactionStatus_EXPIRED"
BILLABLE_STATUSES = (POSTED, PENDING_ADVICE)

ON_US = "TransactionDomains_ON_US"
OFF_US = "TransactionDomains_OFF_US"
