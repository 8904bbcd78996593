"""Transaction version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, struct

from ledgermart.functions.timestamps import seconds_between
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.ordered import PreviousValue, with_window_columns
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import (
    MODIFIED,
    group_by_transaction,
    latest_version_value,
)


def txn_latest_version(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the latest version of each transaction, with its version count and first load date.

    Loading only the latest versions avoids the join fan-out that duplicates charges.
    """
    version = struct("id", "txntype", "transactionstatus", "amount", MODIFIED)
    return (
        group_by_transaction(open_sources(spark, source)["txn_dim"])
        .agg(
            latest_version_value(version).alias("latest"),
            count("*").alias("versions"),
            F.min("loaddate").alias("first_loaddate"),
        )
        .selectExpr(
            "latest.id AS txn_key",
            "txndetailsid",
            "latest.* EXCEPT (id)",
            "versions",
            "first_loaddate",
        )
    )


def status_transitions(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count status transitions by transaction type, with their mean and maximum wait times."""
    versions = (
        open_sources(spark, source)["txn_dim"]
        .filter("txndetailsid IS NOT NULL")
        .select("txndetailsid", "id", MODIFIED, "txntype", "transactionstatus")
    )
    previous_version = PreviousValue(f"struct(transactionstatus, {MODIFIED})")
    wait_seconds = seconds_between(f"earlier.{MODIFIED}", MODIFIED)
    hot_keys = HotKeys(versions, ["txndetailsid"])
    return (
        with_window_columns(
            versions,
            hot_keys.keys,
            [MODIFIED, "id"],
            {"earlier": previous_version},
            hot_keys,
        )
        .filter("earlier IS NOT NULL")
        .groupBy(
            "txntype",
            expr("earlier.transactionstatus AS from_status"),
            expr("transactionstatus AS to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )
