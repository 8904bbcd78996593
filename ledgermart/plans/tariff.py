"""The wallet operator's cost and revenue rules for each transaction type.

The rules reproduce the tariff as booked, including the known anomalies noted in the comments.
The jobs in ``ledgermart.quality`` quantify their impact. VAT is a multiplier, e.g. 1.14.
"""

from ledgermart import codes
from ledgermart.plans.charge_inputs import (
    BANK_ATTEMPTS,
    NETWORK_FEES,
    PAYOUTS,
    PROCESSING_PRICES,
)
from ledgermart.plans.routing import ChargeRule, Ledger

COST = Ledger(
    "cost",
    {
        "network_processing_fees": "double",
        "corepay_fees": "double",
        "total_fees_cost_before_vat": "double",
        "total_fees_cost_after_vat": "double",
        "employee_discount": "double",
        "transaction_discount": "double",
        "discount": "double",
        "entity": "string",
        "protocol": "string",
        "price": "double",
    },
)
REVENUE = Ledger(
    "revenue",
    {
        "employee_vat": "double",
        "transaction_vat": "double",
        "bank_vat": "double",
        "total_vat": "double",
        "employee_fees": "double",
        "transaction_fees": "double",
        "bank_fees": "double",
    },
)

_SCHEDULED_FEE = {
    "network_processing_fees": "network_fee",
    "total_fees_cost_before_vat": "fee_before_vat",
    "total_fees_cost_after_vat": "fee_after_vat",
}
_DISCOUNTS = "coalesce(employeefeesdiscount, 0) + coalesce(transactionfeesdiscount, 0)"

PAYOUT_FEES = "(coalesce(employeefees, 0) + coalesce(transactionfees, 0))"
# The two VAT multipliers are summed, so revenue after VAT is about double what was charged.
PAYOUT_FEES_WITH_VAT = (
    f"{PAYOUT_FEES} * (coalesce(employeefeesvat, 1) + coalesce(transactionfeesvat, 1))"
)

NETWORK_FEE_COST = ChargeRule(
    "cost_network_fees",
    COST,
    types=(
        codes.RECEIVE_P2P,
        codes.ATM_CASH_OUT,
        codes.ATM_CASH_IN,
        codes.RECEIVE_AGENT_CASH_IN,
        codes.RECEIVE_DEPOSIT,
        codes.RECEIVE_EXPAYNET,
    ),
    schedule=NETWORK_FEES,
    where="scheduled",
    before_vat="if(pays_interchange, fee_before_vat + interchange_cents, fee_before_vat)",
    # VAT on the network fee is only booked when interchange is paid.
    after_vat="if(pays_interchange, fee_after_vat + interchange_cents, fee_before_vat)",
    measures=_SCHEDULED_FEE,
)
BILL_TOPUP_COST = ChargeRule(
    "cost_bill_topup",
    COST,
    types=(codes.BILL_PAYMENT, codes.TOP_UP),
    before_vat="if(off_us, service_fees / 2, 0)",
)
BANK_PAYMENT_COST = ChargeRule(
    "cost_bank_payment",
    COST,
    types=(codes.SEND_BANK_PAYMENT,),
    details=BANK_ATTEMPTS,
    schedule=PROCESSING_PRICES,
    before_vat="coalesce(corepayfees, 0) + coalesce(discount, 0)",
    measures={
        "corepay_fees": "coalesce(corepayfees, 0)",
        "total_fees_cost_before_vat": "coalesce(corepayfees, 0)",
        "total_fees_cost_after_vat": "coalesce(corepayfees, 0)",
        "discount": "coalesce(discount, 0)",
        # The price is not part of any total, but each effective price produces a separate line.
        "entity": "entity",
        "protocol": "protocol",
        "price": "price",
    },
)
SME_DEPOSIT_COST = ChargeRule(
    "cost_sme_deposit",
    COST,
    types=(codes.SEND_SME_DEPOSIT,),
    details=PAYOUTS,
    schedule=NETWORK_FEES,
    before_vat=f"{_DISCOUNTS} + double(fee_before_vat)",
    after_vat=f"{_DISCOUNTS} + double(fee_after_vat)",
    measures={
        **_SCHEDULED_FEE,
        "employee_discount": "coalesce(employeefeesdiscount, 0)",
        "transaction_discount": "coalesce(transactionfeesdiscount, 0)",
        # Unlike the totals, this is 0 if either discount is null.
        "discount": "coalesce(employeefeesdiscount + transactionfeesdiscount, 0)",
        "price": "NULL",
    },
)

BANK_PAYMENT_REVENUE = ChargeRule(
    "revenue_bank_payment",
    REVENUE,
    types=(codes.SEND_BANK_PAYMENT,),
    details=BANK_ATTEMPTS,
    # A payment whose reversal flag is true or null still incurs its cost but earns no revenue.
    where="NOT isreversedflag",
    before_vat="coalesce(platformfees, 0)",
    after_vat="coalesce(platformfees, 0) * coalesce(vat, 1)",
    measures={
        "bank_fees": "coalesce(platformfees, 0)",
        "bank_vat": "coalesce(vat, 0)",
        "total_vat": "coalesce(vat, 0)",
    },
)
# A missing fee stays null on payroll lines and defaults to 0 on other deposits.
_MISSING_FEE = f"if(txntype = '{codes.SEND_SME_PAYROLL_DEPOSIT}', NULL, 0)"
DISBURSEMENT_REVENUE = ChargeRule(
    "revenue_disbursement",
    REVENUE,
    types=(codes.SEND_SME_DEPOSIT, codes.SEND_SME_PAYROLL_DEPOSIT),
    details=PAYOUTS,
    before_vat=PAYOUT_FEES,
    after_vat=PAYOUT_FEES_WITH_VAT,
    measures={
        "employee_fees": f"coalesce(employeefees, {_MISSING_FEE})",
        "transaction_fees": f"coalesce(transactionfees, {_MISSING_FEE})",
        "employee_vat": "coalesce(employeefeesvat, 0)",
        "transaction_vat": "coalesce(transactionfeesvat, 0)",
        "total_vat": "coalesce(employeefeesvat, 0) + coalesce(transactionfeesvat, 0)",
    },
)
ATM_REVENUE = ChargeRule(
    "revenue_atm",
    REVENUE,
    types=(
        codes.ATM_CASH_OUT,
        codes.ATM_CASH_IN,
        codes.ATM_CASH_OUT_REVERSAL,
        codes.ATM_CASH_IN_REVERSAL,
    ),
    before_vat="""if(earns_interchange AND hasservicefees,
                     interchange_amount + service_fees, coalesce(service_fees, 0))""",
)


def _direct_fee(amount_expr: str, *txn_types: str, where: str = "true") -> ChargeRule:
    return ChargeRule(
        "revenue_direct_fees", REVENUE, txn_types, before_vat=amount_expr, where=where
    )


DIRECT_FEE_REVENUE = (
    _direct_fee(
        "coalesce(amount, 0)",
        codes.SEND_SME_SUBSCRIPTION_PAYMENT,
        where="NOT isreversedflag",
    ),
    _direct_fee(
        "if(earns_interchange AND off_us, interchange_amount, 0)", codes.SEND_P2P
    ),
    _direct_fee("service_fees", codes.BILL_PAYMENT, codes.TOP_UP),
    _direct_fee("amount", codes.CREATE_VCN_FEES),
    _direct_fee(
        "if(hasservicefees, service_fees, 0)", codes.SEND_REDEEM_SME_INADVANCE_DEPOSIT
    ),
)

COST_RULES = (NETWORK_FEE_COST, BILL_TOPUP_COST, BANK_PAYMENT_COST, SME_DEPOSIT_COST)
REVENUE_RULES = (
    BANK_PAYMENT_REVENUE,
    DISBURSEMENT_REVENUE,
    ATM_REVENUE,
    *DIRECT_FEE_REVENUE,
)
TARIFF = (*COST_RULES, *REVENUE_RULES)
