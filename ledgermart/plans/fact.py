"""Build the fact table: dimension keys, cost, revenue and profit for every transaction version.

Charges are joined on ``txndetailsid``, so each version matches the cost and revenue lines of all
versions of its transaction. Cost/revenue line pairs with identical totals are merged into one
fact row, where profit is counted once per pair but cost and revenue are counted only once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgermart.functions.keys import surrogate_key
from ledgermart.functions.money import cents, is_finite
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import is_small
from ledgermart.plans.charge_totals import TRANSACTION_KEY_EXPRS, ChargeTotals
from ledgermart.plans.clock import DEFAULT_CLOCK, get_load_timestamp
from ledgermart.plans.dimension_keys import (
    CALENDAR_KEYS,
    PARTY_KEYS,
    restore_transactions,
    compact_transactions,
    unresolved_transactions,
    with_calendar_keys,
    with_party_keys,
)
from ledgermart.plans.routing import ChargeRule
from ledgermart.plans.tariff import TARIFF
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.transactions import TIME_ROLES

# Columns a fact row reads from its own transaction version; the rest are only used for charges.
TXN_COLUMNS = (
    "id",
    "txndetailsid",
    "walletdetailsid",
    "clientdetails",
    "amount",
    *TIME_ROLES.values(),
)
UNROUNDED_TOTALS = (
    "cost_before_vat",
    "revenue_before_vat",
    "cost_after_vat",
    "revenue_after_vat",
)
_TEXT_KEYS = ("wallet_key", "client_key", "employee_key", "profile_key", "txn_key")

# Schema contract for the fact table. ``id`` is the primary key; all other columns are nullable.
FACT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        *(StructField(name, LongType()) for name in CALENDAR_KEYS),
        *(StructField(name, StringType()) for name in _TEXT_KEYS),
        StructField("is_employee", BooleanType()),
        StructField("amount", DoubleType()),
        *(
            StructField(f"total_{name}", DecimalType(38, 2))
            for name in UNROUNDED_TOTALS
        ),
        StructField("total_profit", DecimalType(38, 2)),
        StructField("loaddate", TimestampNTZType()),
    ]
)


def _finite_or_zero(column: str) -> str:
    return f"if({is_finite(column)}, {column}, 0)"


# SQL expressions over the output of ``unrounded_fact``.
MARGIN = (
    f"({_finite_or_zero('revenue_before_vat')} - {_finite_or_zero('cost_before_vat')})"
)
BOOKED_PROFIT = f"merged_pairs * {MARGIN}"


def transaction_fact(
    sources: Sources,
    clock: datetime = DEFAULT_CLOCK,
    *,
    txns: DataFrame | None = None,
    rules: Sequence[ChargeRule] = TARIFF,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build the fact rows with the columns in ``FACT_SCHEMA``.

    Args:
        txns: the transaction versions to build rows for; defaults to all. Charges are still
            computed from every version in ``sources``.
        rules: the charge rules to apply.
        attributes: additional transaction columns to include, such as the transaction type.
    """
    return unrounded_fact(sources, clock, txns, rules, attributes).select(
        surrogate_key(
            ["txn_key", *PARTY_KEYS], [*CALENDAR_KEYS, *UNROUNDED_TOTALS]
        ).alias("id"),
        *CALENDAR_KEYS,
        *_TEXT_KEYS,
        "is_employee",
        "amount",
        *(
            cents(_finite_or_zero(name)).alias(f"total_{name}")
            for name in UNROUNDED_TOTALS
        ),
        cents(BOOKED_PROFIT).alias("total_profit"),
        timestamp_ntz_literal(get_load_timestamp(clock)).alias("loaddate"),
        *attributes,
    )


def select_fact_columns(
    sources: Sources,
    fact: DataFrame | None,
    *exprs: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Select ``exprs`` from the fact table, plus ``attributes`` of each row's transaction version.

    Reads the stored ``fact`` if provided; otherwise builds it from ``sources``.
    """
    if fact is None:
        fact = transaction_fact(sources, attributes=attributes)
    elif attributes:
        txns = sources["txn_dim"].selectExpr("id AS txn_key", *attributes)
        fact = lookup(fact, txns, ["txn_key"], few_per_key=True, identity=["id"])
    return fact.selectExpr(*exprs, *attributes)


def fact_collapsed_profit(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each fact row's booked profit (once per merged pair) with its profit counted once."""
    return (
        unrounded_fact(open_sources(spark, source), clock)
        .select(
            "txn_key",
            "wallet_key",
            "client_key",
            "employee_key",
            "profile_key",
            "merged_pairs",
            cents(BOOKED_PROFIT).alias("total_profit"),
            cents(MARGIN).alias("collapsed_profit"),
        )
        .selectExpr("*", "total_profit - collapsed_profit AS overstated")
    )


def unrounded_fact(
    sources: Sources,
    clock: datetime,
    txns: DataFrame | None = None,
    rules: Sequence[ChargeRule] = TARIFF,
    attributes: Sequence[str] = (),
    by_transaction: bool = False,
) -> DataFrame:
    """Build the rows for ``transaction_fact``, with ``UNROUNDED_TOTALS`` and ``merged_pairs``.

    If ``by_transaction`` is set, charges are joined last so that a downstream aggregation by
    ``transaction`` reuses their shuffle.
    """
    sources.open_all()
    txns = sources["txn_dim"] if txns is None else txns
    df = unresolved_transactions(txns, *TRANSACTION_KEY_EXPRS, "amount", *attributes)
    totals = ChargeTotals(sources, rules, clock)
    if is_large := not is_small(txns):
        df = compact_transactions(df, attributes)

    def with_dimension_keys(df: DataFrame) -> DataFrame:
        df = with_party_keys(df, txns, sources)
        return with_calendar_keys(
            restore_transactions(df, attributes) if is_large else df, txns, sources
        )

    # Totals widen rows less than dimension keys do, so join them first unless they cause fan-out.
    if totals.skewed or by_transaction:
        return totals.attach(with_dimension_keys(df))
    return with_dimension_keys(totals.attach(df))
