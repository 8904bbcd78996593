"""Filters and version-resolution helpers for the versioned transaction dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, max_by, struct, when

from ledgermart import codes
from ledgermart.operators.joins import semi_join
from ledgermart.storage.scratch import checkpoint_if_large

CREATED = "transaction_createdat_local"
MODIFIED = "transaction_modifiedat_local"
COMMITTED = "transaction_commitat_local"

# The timestamp column for each of the three calendar dimension roles.
TIME_ROLES = {"modified": MODIFIED, "created": CREATED, "commit": COMMITTED}


def _among(column: str, values: Sequence[str]) -> Column:
    return expr(f"{column} IN ({', '.join(map(repr, values))})")


def has_type(*types: str) -> Column:
    """Whether a row's ``txntype`` is exactly one of ``types``."""
    return _among("txntype", types)


def has_status(*statuses: str) -> Column:
    """Whether a row's ``transactionstatus`` is exactly one of ``statuses``."""
    return _among("transactionstatus", statuses)


def in_domain(domain: str) -> Column:
    """Whether a row's ``transactiondomain`` is exactly ``domain``."""
    return _among("transactiondomain", [domain])


def is_billable() -> Column:
    """Whether a row has a billable status."""
    return has_status(*codes.BILLABLE_STATUSES)


def has_wallet_and_time() -> Column:
    """Whether a row has a non-null wallet ID and creation timestamp."""
    return expr(f"walletdetailsid IS NOT NULL AND {CREATED} IS NOT NULL")


def group_by_transaction(txns: DataFrame) -> GroupedData:
    """Group versions by transaction. Each row with a null ``txndetailsid`` is its own group."""
    return txns.groupBy(
        "txndetailsid", expr("if(txndetailsid IS NULL, id, NULL) AS _own_id")
    )


def latest_version_value(value: Column) -> Column:
    """Aggregate to the latest version's ``value``, by modified time (nulls lowest), then ``id``."""
    return max_by(value, struct(MODIFIED, "id"))


def with_all_versions(txns: DataFrame, history: DataFrame) -> DataFrame:
    """Return all versions of the transactions in ``txns``, a subset of ``history``."""
    txn_ids = checkpoint_if_large(txns.select("txndetailsid"))
    versions = semi_join(history, txn_ids, ["txndetailsid"])
    return versions.unionByName(txns.filter("txndetailsid IS NULL"))


def latest_versions(
    txns: DataFrame,
    columns: Sequence[Column | str],
    where: Column,
    *,
    few: bool = False,
) -> DataFrame:
    """Return ``columns`` of each transaction's latest version, if that version matches ``where``.

    The filter can't be pushed down, since a non-matching version still supersedes older ones.
    Only the keys of non-matching versions are shuffled. Set ``few`` for a selective filter, so
    that only transactions with a matching version are aggregated.
    """
    if few:
        txns = with_all_versions(txns.filter(where), txns)
    payload = when(where, struct(*columns))
    return (
        group_by_transaction(
            txns.select("txndetailsid", "id", MODIFIED, payload.alias("_wanted"))
        )
        .agg(latest_version_value(col("_wanted")).alias("_latest"))
        .filter("_latest IS NOT NULL")
        .select("_latest.*")
    )
