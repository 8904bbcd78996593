"""The twelve source tables and the columns that the jobs rely on."""

from dataclasses import dataclass

DIMENSIONS = "dimensions"
OPERATIONAL = "operational"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table declaration. ``fee_columns`` hold numeric values ingested as strings."""

    group: str
    name: str
    columns: dict[str, str]
    fee_columns: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def first_column(self) -> str:
        """The first column, which is the record key in tables that have one."""
        return next(iter(self.columns))


TXN_DIM = SourceTable(
    DIMENSIONS,
    "txn_dim",
    {
        "id": "string",
        "txndetailsid": "string",
        "walletdetailsid": "string",
        "clientdetails": "string",
        "txntype": "string",
        "transactiondomain": "string",
        "transactionstatus": "string",
        "transactionreference": "string",
        "interchangeaction": "string",
        "interchange_amount": "double",
        "service_fees": "double",
        "hasservicefees": "boolean",
        "isreversedflag": "boolean",
        "amount": "double",
        "transaction_createdat_local": "timestamp_ntz",
        "transaction_modifiedat_local": "timestamp_ntz",
        "transaction_commitat_local": "timestamp_ntz",
        "loaddate": "timestamp_ntz",
    },
)
WALLET_DIM = SourceTable(
    DIMENSIONS,
    "wallet_dim",
    {
        "id": "string",
        "walletid": "string",
        "walletnumber": "string",
        "profileid": "string",
        "partnerid": "string",
        "currentflag": "boolean",
        "validfrom": "timestamp_ntz",
        "loaddate": "timestamp_ntz",
    },
)
EMPLOYEE_DIM = SourceTable(
    DIMENSIONS,
    "employee_dim",
    {
        "id": "string",
        "employee_mobile": "string",
        "clientid": "string",
        "employee_createdat_local": "timestamp_ntz",
        "employee_deletedat_local": "timestamp_ntz",
        "loaddate": "timestamp_ntz",
    },
)
CLIENT_DIM = SourceTable(
    DIMENSIONS,
    "client_dim",
    {
        "id": "string",
        "clientid": "string",
        "clientname": "string",
        "industry": "string",
        "currentflag": "boolean",
        "loaddate": "timestamp_ntz",
    },
)
PROFILE_DIM = SourceTable(
    DIMENSIONS,
    "profile_dim",
    {
        "id": "string",
        "walletprofileid": "string",
        "partnerid": "string",
        "profile_name": "string",
    },
)
DATE_DIM = SourceTable(
    DIMENSIONS,
    "date_dim",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year_no": "int",
        "quarter_no": "int",
        "month_no": "int",
        "weekday_no": "int",
    },
)
TIME_DIM = SourceTable(
    DIMENSIONS,
    "time_dim",
    {"time_id": "bigint", "full_time": "string", "hour_no": "int"},
)
NETWORK_FEES = SourceTable(
    DIMENSIONS,
    "network_fees",
    {
        "transactiontype": "string",
        "transactiondomain": "string",
        "amount": "decimal(18,4)",
        "vat": "decimal(18,4)",
    },
)
PROCESSING_PRICES = SourceTable(
    DIMENSIONS,
    "processing_prices",
    {
        "transactiontype": "string",
        "entity": "string",
        "protocol": "string",
        "price": "double",
        "createdat": "timestamp_ntz",
        "endedat": "timestamp_ntz",
    },
)
BANK_PAYMENT_TXNS = SourceTable(
    OPERATIONAL,
    "bank_payment_txns",
    {
        "banktxnid": "bigint",
        "originaltransactionid": "string",
        "bankpaymentid": "string",
        "amount": "double",
        "corepayfees": "string",
        "platformfees": "string",
        "createdat": "timestamp_ntz",
        "loaddate": "timestamp_ntz",
    },
    fee_columns=("corepayfees", "platformfees"),
)
BANK_PAYMENTS = SourceTable(
    OPERATIONAL,
    "bank_payments",
    {
        "bankpaymentid": "string",
        "discount": "string",
        "vat": "string",
        "createdat": "timestamp_ntz",
        "loaddate": "timestamp_ntz",
    },
    fee_columns=("discount", "vat"),
)
_DISBURSEMENT_FEES = (
    "employeefees",
    "transactionfees",
    "employeefeesvat",
    "transactionfeesvat",
    "employeefeesdiscount",
    "transactionfeesdiscount",
)
DISBURSEMENT_TXNS = SourceTable(
    OPERATIONAL,
    "disbursement_txns",
    {
        "disbursementtxnid": "bigint",
        "wallettransactionreference": "string",
        "amount": "double",
        **dict.fromkeys(_DISBURSEMENT_FEES, "string"),
        "loaddate": "timestamp_ntz",
    },
    fee_columns=_DISBURSEMENT_FEES,
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        TXN_DIM,
        WALLET_DIM,
        EMPLOYEE_DIM,
        CLIENT_DIM,
        PROFILE_DIM,
        DATE_DIM,
        TIME_DIM,
        NETWORK_FEES,
        PROCESSING_PRICES,
        BANK_PAYMENT_TXNS,
        BANK_PAYMENTS,
        DISBURSEMENT_TXNS,
    )
}
