"""Resolve a transaction's wallet, employment, profile, client and calendar dimension keys.

Every lookup is a left join: unmatched transactions are kept, and a transaction with multiple
matches produces one output row per combination.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_add, unix_date

from ledgermart.functions.packing import pack_text, unpack_text
from ledgermart.functions.timestamps import date_of, minute_of_day, parse_minute_of_day
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.plans.employee_keys import wallets_with_employment, with_employee_key
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.parties import with_client_id
from ledgermart.sources.transactions import CREATED, TIME_ROLES

PARTY_KEYS = ("wallet_key", "employee_key", "profile_key", "client_key")
CALENDAR_KEYS = tuple(
    f"{kind}_txn_{role}_key" for role in TIME_ROLES for kind in ("date", "time")
)


def calendar_dates(sources: Sources) -> DataFrame:
    """Return the date dimension, keyed by ``day``."""
    return sources["date_dim"].withColumnRenamed("full_date", "day")


def calendar_minutes(sources: Sources) -> DataFrame:
    """Return the time dimension, keyed by ``minute`` (null unless the time is a whole minute)."""
    return sources["time_dim"].withColumn("minute", parse_minute_of_day("full_time"))


def calendar_references(txns: DataFrame) -> DataFrame:
    """Unpivot the three timestamps into rows of ``id``, ``role_name``, ``day`` and ``minute``."""
    timestamps = txns.selectExpr(
        "id", *(f"{ts_col} AS `{role}`" for role, ts_col in TIME_ROLES.items())
    )
    return timestamps.unpivot("id", list(TIME_ROLES), "role_name", "time").select(
        "id",
        "role_name",
        date_of("time").alias("day"),
        minute_of_day("time").alias("minute"),
    )


def unresolved_transactions(txns: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``txn_key``, the three timestamps, the party natural keys and ``extra_exprs``."""
    columns = (
        "id AS txn_key",
        "walletdetailsid",
        "clientid",
        *TIME_ROLES.values(),
        *extra_exprs,
    )
    return with_client_id(txns).selectExpr(*dict.fromkeys(columns))


def compact_transactions(df: DataFrame, preserved_cols: Collection[str]) -> DataFrame:
    """Reduce the row size of ``unresolved_transactions`` for the charge and party lookups.

    Packs ``txn_key`` and encodes timestamps as whole-minute offsets from the creation time. The
    creation time itself and any timestamps in ``preserved_cols`` are left unchanged.
    """
    offsets = {
        ts_col: _epoch_minute(ts_col) - _base_epoch_minute()
        for ts_col in _calendar_only_columns(preserved_cols)
    }
    return df.withColumns({"txn_key": pack_text("txn_key"), **offsets})


def restore_transactions(df: DataFrame, preserved_cols: Collection[str]) -> DataFrame:
    """Reverse ``compact_transactions``, restoring encoded timestamps to minute precision."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamps = {
        ts_col: timestamp_add("MINUTE", col(ts_col) + _base_epoch_minute(), epoch)
        for ts_col in _calendar_only_columns(preserved_cols)
    }
    return df.withColumns({"txn_key": unpack_text("txn_key"), **timestamps})


def _calendar_only_columns(preserved_cols: Collection[str]) -> list[str]:
    return [
        ts_col
        for ts_col in TIME_ROLES.values()
        if ts_col not in (CREATED, *preserved_cols)
    ]


def _epoch_minute(ts_col: str) -> Column:
    return unix_date(date_of(ts_col)).cast("long") * 24 * 60 + minute_of_day(ts_col)


def _base_epoch_minute() -> Column:
    return coalesce(_epoch_minute(CREATED), lit(0))


def with_calendar_keys(df: DataFrame, txns: DataFrame, sources: Sources) -> DataFrame:
    """Add ``CALENDAR_KEYS`` to ``df``, which must derive from ``unresolved_transactions(txns)``."""
    calendar_dims = {
        "date": (date_of, calendar_dates(sources).select("day", "date_id")),
        "time": (minute_of_day, calendar_minutes(sources).select("minute", "time_id")),
    }
    join_keys = {
        f"{role}_{kind}": key_fn(ts_col)
        for role, ts_col in TIME_ROLES.items()
        for kind, (key_fn, _) in calendar_dims.items()
    }
    df = df.withColumns(join_keys)
    for role in TIME_ROLES:
        for kind, (_, dim) in calendar_dims.items():
            role_dim = dim.toDF(f"{role}_{kind}", f"{kind}_txn_{role}_key")
            hot_keys = HotKeys(
                txns, [f"{role}_{kind}"], lambda sample: sample.withColumns(join_keys)
            )
            df = lookup(df, role_dim, hot_keys.keys, identity=["txn_key"], hot=hot_keys)
    return df


def with_party_keys(df: DataFrame, txns: DataFrame, sources: Sources) -> DataFrame:
    """Add ``PARTY_KEYS`` and ``is_employee``.

    ``df`` must derive from ``unresolved_transactions(txns)``; ``txns`` is sampled for hot keys.
    The lookups that widen rows the most run last, to minimize shuffle size.
    """
    clients = sources["client_dim"].selectExpr("clientid", "id AS client_key")
    profiles = sources["profile_dim"].selectExpr(
        "walletprofileid AS profileid", "partnerid", "id AS profile_key"
    )
    hot_clients = HotKeys(txns, ["clientid"], prepare=with_client_id)
    hot_wallets = HotKeys(txns, ["walletdetailsid"])
    lookup_dim = partial(lookup, identity=["txn_key"], tasks=sources.tasks_for(txns))

    def with_client_key(df: DataFrame) -> DataFrame:
        return lookup_dim(df, clients, hot_clients.keys, hot=hot_clients)

    def with_wallet_and_employee_keys(df: DataFrame) -> DataFrame:
        wallets = wallets_with_employment(sources)
        df = lookup_dim(df, wallets, hot_wallets.keys, hot=hot_wallets)
        return with_employee_key(df, sources, hot_wallets)

    if fits_broadcast(clients):
        df = with_client_key(with_wallet_and_employee_keys(df))
    else:
        df = with_wallet_and_employee_keys(with_client_key(df))
    df = lookup(df, profiles, ["profileid", "partnerid"], identity=["txn_key"])
    is_employee = expr("client_key IS NOT NULL AND employee_key IS NOT NULL")
    return df.withColumn("is_employee", is_employee)


def txn_dimension_keys(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return every transaction version with its resolved dimension keys."""
    sources = open_sources(spark, source)
    txns = sources["txn_dim"]
    resolved = with_party_keys(unresolved_transactions(txns), txns, sources)
    resolved = with_calendar_keys(resolved, txns, sources)
    return resolved.select("txn_key", *PARTY_KEYS, *CALENDAR_KEYS, "is_employee")
