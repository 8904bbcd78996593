"""Builders for small test tables. All values, including the malformed text, are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgermart import codes
from ledgermart.plans.tariff import TARIFF
from ledgermart.sources.declarations import DISBURSEMENT_TXNS, SOURCE_TABLES
from ledgermart.sources.transactions import COMMITTED, CREATED, MODIFIED

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(38,2)": pa.decimal128(38, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= columns.keys() for row in rows)
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, with size statistics available as for a file source."""
    columns = dict(column.split(" ") for column in ddl.split(", "))
    table = _arrow_table(
        columns, [dict(zip(columns, row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(table, ddl)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve source tables. Omitted tables are empty and omitted columns are null."""
    source_dir.mkdir(exist_ok=True)
    for name, table in SOURCE_TABLES.items():
        arrow_table = _arrow_table(table.columns, tables.get(name, []))
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def txn(key: str, txntype: str = codes.CREATE_VCN_FEES, **values) -> dict:
    """Build a single-version, posted on-us transaction; ``values`` override the defaults."""
    defaults = {
        "id": key,
        "txndetailsid": key,
        "transactionreference": key,
        "txntype": txntype,
        "transactiondomain": codes.ON_US,
        "transactionstatus": codes.POSTED,
        "isreversedflag": False,
        CREATED: datetime(2024, 6, 15, 10, 30),
    }
    return defaults | values


_TICK = timedelta(microseconds=1)
# A leap day, a daylight-saving gap and overlap, and the ends of a month and a year.
_BASE_TIMES = (
    datetime(2024, 2, 29, 23, 59, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30, 23, 30),
    datetime(2024, 9, 30, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 45),
)
# Boundary values: each time threshold used by the jobs, and one microsecond past it.
_OFFSETS = [
    timedelta(minutes=n) + ticks * _TICK
    for n in (0, 1, 30, 60, 1440)
    for ticks in (0, 1)
]
_TIMES = [base + offset for base in _BASE_TIMES for offset in _OFFSETS] + [None] * 3
_LOAD_TIMES = [
    base.replace(hour=hour, minute=0)
    for base in _BASE_TIMES
    for hour in (12, 13, 15, 16)
]
_AMOUNTS = (10.0, 10.0, 10.0, 2.345, 1.005, -2.675, 0.0, None, math.nan, math.inf)
_FEES = (
    "1.5",
    "1.5000",
    " 1.14E+00 ",
    "0",
    "-.25",
    None,
    None,
    "",
    "N/A",
    "NaN",
    "1,5",
    "1e999",
)
_TYPES = [txn_type for rule in TARIFF for txn_type in rule.types] + [
    codes.SEND_P2P.lower(),
    None,
]
_TYPES += [codes.SEND_P2P, codes.RECEIVE_P2P] * 3
_STATUSES = [codes.POSTED] * 6 + [codes.PENDING_ADVICE, codes.FAILED, codes.EXPIRED]
_STATUSES += [codes.POSTED + " ", None]
_DOMAINS = (codes.ON_US, codes.ON_US, codes.OFF_US, codes.OFF_US, None)
_FLAGS = (True, True, False, False, None)
_CLIENT_JSON = (
    None,
    None,
    "",
    "{}",
    "null",
    '{"clientId": "1"}',
    '{"clientId": "1", "channel": "app"}',
    '{"clientId": 2}',
    '{"branch": {"tags": ["a"]}, "note": "\\"経費\\" 😀", "clientId": "3"}',
    '{"clientId": "99"}',
    '{"clientId": " 1"}',
    '{"clientID": "1"}',
    '{"clientId": null}',
    '{"clientId": ["1"]}',
    '{"client": {"clientId": "1"}}',
    '[{"clientId": "1"}]',
    '{"clientId": "1',
)


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate source tables from small sets of edge-case values.

    Keys are skewed: one wallet and one reference each cover about a third of the transactions.
    """
    choice = Random(7).choice

    def random_key(prefix: str, cardinality: int) -> str | None:
        return choice(
            [f"{prefix}{i}" for i in range(cardinality)]
            + [None] * (1 + cardinality // 15)
        )

    def skewed_key(prefix: str, cardinality: int) -> str | None:
        return choice(
            [
                f"{prefix}0",
                random_key(prefix, cardinality),
                random_key(prefix, cardinality),
            ]
        )

    def random_loaddate() -> dict:
        return {"loaddate": choice([*_LOAD_TIMES, None])}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[:8] + rows[:1] * 20

    txns = [
        {
            "id": f"v{i}",
            "txndetailsid": random_key("t", 600),
            "walletdetailsid": skewed_key("w", 40),
            "clientdetails": choice(_CLIENT_JSON),
            "txntype": choice(_TYPES),
            "transactiondomain": choice(_DOMAINS),
            "transactionstatus": choice(_STATUSES),
            "transactionreference": skewed_key("r", 60),
            "interchangeaction": choice(
                ["debit", "DEBIT", "Credit", "credit", " debit", None]
            ),
            **{
                name: choice(_AMOUNTS)
                for name in ("interchange_amount", "service_fees", "amount")
            },
            **{name: choice(_FLAGS) for name in ("hasservicefees", "isreversedflag")},
            **{name: choice(_TIMES) for name in (CREATED, MODIFIED, COMMITTED)},
            **random_loaddate(),
        }
        for i in range(900)
    ]
    txns += [
        txn(f"many{i}", codes.TOP_UP, txndetailsid="t0", service_fees=i % 2)
        for i in range(30)
    ]
    # A version with a null txndetailsid whose id collides with another transaction's txndetailsid.
    txns.append(txn("t0", txndetailsid=None, amount=5.0))
    bank_txns = [row for row in txns if row["txntype"] == codes.SEND_BANK_PAYMENT]
    attempts = [
        {
            "banktxnid": choice(range(70)),
            "originaltransactionid": choice(
                [row["txndetailsid"]] * 8 + ["unknown", None]
            ),
            "bankpaymentid": skewed_key("b", 20),
            "amount": choice([row["amount"], choice(_AMOUNTS)]),
            "corepayfees": choice(_FEES),
            "platformfees": choice(_FEES),
            "createdat": row[CREATED] and row[CREATED] + choice([-_TICK, *_OFFSETS]),
            **random_loaddate(),
        }
        for row in (choice(bank_txns) for _ in range(80))
    ]
    dates = sorted({ts.date() for ts in _TIMES if ts} - {date(2024, 2, 29)})
    times_of_day = [
        "00:00:00",
        "00:29:00",
        "02:30:00",
        "12:00:00",
        "12:00:00",
        "23:59:59",
        "1:30",
        None,
    ]
    return {
        "txn_dim": txns,
        "wallet_dim": [
            {
                "id": f"wk{i}",
                "walletid": "w0" if i < 15 else random_key("w", 35),
                "walletnumber": random_key("m", 15),
                "profileid": random_key("p", 3),
                "partnerid": random_key("q", 2),
                "currentflag": i == 0 if i < 15 else choice(_FLAGS),
                "validfrom": choice(_TIMES[::5]),
                **random_loaddate(),
            }
            for i in range(90)
        ],
        "employee_dim": [
            {
                "id": f"e{i}",
                "employee_mobile": skewed_key("m", 15),
                "clientid": random_key("", 4),
                "employee_createdat_local": choice(_TIMES),
                "employee_deletedat_local": choice(
                    [choice(_TIMES), choice(_TIMES), None]
                ),
                **random_loaddate(),
            }
            for i in range(60)
        ],
        "client_dim": [
            {
                "id": f"c{i}",
                "clientid": clientid,
                "clientname": choice(["Ünïcode", "plain", None]),
                "industry": choice(["retail", "farming", None]),
                "currentflag": is_current,
                **random_loaddate(),
            }
            for i, (clientid, is_current) in enumerate(
                [
                    ("1", True),
                    ("1", False),
                    ("2", None),
                    ("3", True),
                    ("3", True),
                    (None, True),
                ]
            )
        ],
        "profile_dim": [
            {
                "id": f"pk{i}",
                "walletprofileid": random_key("p", 3),
                "partnerid": random_key("q", 2),
                "profile_name": random_key("name", 2),
            }
            for i in range(12)
        ],
        "date_dim": [
            {
                "date_id": 20240100 + 40 * i,
                "full_date": day,
                "weekday_no": choice([1, 7, None]),
            }
            for i, day in enumerate([*dates, dates[2], None])
        ],
        "time_dim": [
            {"time_id": i, "full_time": full_time, "hour_no": choice([0, 12, None])}
            for i, full_time in enumerate(times_of_day)
        ],
        "network_fees": [
            {
                "transactiontype": txn_type,
                "transactiondomain": choice(_DOMAINS),
                "amount": choice([Decimal("0.125"), Decimal("2"), Decimal("2"), None]),
                "vat": choice([Decimal("1.14"), Decimal("1.14"), None]),
            }
            for txn_type in [
                codes.RECEIVE_P2P,
                codes.ATM_CASH_OUT,
                codes.SEND_SME_DEPOSIT,
            ]
            * 4
        ],
        "processing_prices": add_duplicates(
            [
                {
                    "transactiontype": choice(
                        [codes.SEND_BANK_PAYMENT] * 3 + [codes.TOP_UP]
                    ),
                    "entity": choice(["first", "second"]),
                    "protocol": choice(["fast", None]),
                    "price": choice([0.5, 0.5, None]),
                    "createdat": choice(_TIMES),
                    "endedat": choice([choice(_TIMES), None]),
                }
                for _ in range(10)
            ]
        ),
        "bank_payment_txns": add_duplicates(attempts),
        "bank_payments": add_duplicates(
            [
                {
                    "bankpaymentid": f"b{choice(range(18))}",
                    "discount": choice(_FEES),
                    "vat": choice(_FEES),
                    **random_loaddate(),
                }
                for _ in range(22)
            ]
        ),
        "disbursement_txns": add_duplicates(
            [
                {
                    "disbursementtxnid": choice(range(60)),
                    "wallettransactionreference": (
                        "r0" if i < 2 else random_key("r", 70)
                    ),
                    "amount": choice(_AMOUNTS),
                    **{
                        name: choice(_FEES[: 7 + i % 6])
                        for name in DISBURSEMENT_TXNS.fee_columns
                    },
                    **random_loaddate(),
                }
                for i in range(80)
            ]
        ),
    }
