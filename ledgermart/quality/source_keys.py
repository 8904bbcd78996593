"""Profile source table size, freshness and the join keys used to build the fact table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr, isnull, xxhash64

from ledgermart.operators.constraints import KeyColumns, link_report
from ledgermart.operators.joins import semi_join
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.operators.sizing import is_small
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.declarations import SOURCE_TABLES, SourceTable
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

PROFILED_KEYS = ("txndetailsid", "walletdetailsid", "transactionreference", "txntype")


def _composite_key_expr(first_col: str, second_col: str) -> str:
    """Build SQL encoding a two-column key as an unambiguous string, null if either part is null."""
    return f"concat(length({first_col}), ':', {first_col}, {second_col})"


# Natural join keys used to build the fact table: (child table, key), (parent table, key).
SOURCE_RELATIONSHIPS = {
    "txn_wallet": (("txn_dim", "walletdetailsid"), ("wallet_dim", "walletid")),
    "wallet_profile": (
        ("wallet_dim", _composite_key_expr("profileid", "partnerid")),
        ("profile_dim", _composite_key_expr("walletprofileid", "partnerid")),
    ),
    "employee_wallet": (
        ("employee_dim", "employee_mobile"),
        ("wallet_dim", "walletnumber"),
    ),
    "bank_txn": (
        ("bank_payment_txns", "originaltransactionid"),
        ("txn_dim", "txndetailsid"),
    ),
    "bank_batch": (
        ("bank_payment_txns", "bankpaymentid"),
        ("bank_payments", "bankpaymentid"),
    ),
    "disbursement_txn": (
        ("disbursement_txns", "wallettransactionreference"),
        ("txn_dim", "transactionreference"),
    ),
}


def source_catalog_load(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Report row count, duplicates and freshness for each declared source as a pre-run check.

    Fails if a source is missing, or if a declared column is missing or has the wrong type.
    """
    sources = open_sources(spark, source)
    sources.validate()
    count_dfs = (
        _row_counts(table, sources[table.name]) for table in SOURCE_TABLES.values()
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name", "source_group")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(repeats) AS repeated_rows"),
            expr("max(loaddate) AS newest_loaddate"),
            expr("sum(undated) AS null_loaddates"),
        )
    )


def _row_counts(table: SourceTable, source_df: DataFrame) -> DataFrame:
    has_loaddate = "loaddate" in table.columns

    def select_metrics(
        df: DataFrame, count_expr: str, duplicates_expr: str, with_loaddate: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.group}' AS source_group",
            f"bigint({count_expr}) AS copies",
            f"bigint({duplicates_expr}) AS repeats",
            f"CAST({'loaddate' if with_loaddate else 'NULL'} AS timestamp_ntz) AS loaddate",
            f"bigint({f'if(loaddate IS NULL, {count_expr}, 0)' if with_loaddate else 0}) AS undated",
        )

    zero_counts = select_metrics(
        source_df.sparkSession.range(1, numPartitions=1), "0", "0", False
    )
    if is_small(source_df):
        distinct_rows = source_df.groupBy(*table.columns).count()
        return zero_counts.union(
            select_metrics(distinct_rows, "count", "count - 1", has_loaddate)
        )
    # Only rows with a duplicate hash are shuffled in full for an exact comparison.
    hashed_df = source_df.withColumn("row_hash", xxhash64(*table.columns))
    duplicate_hashes = checkpoint(
        hashed_df.groupBy("row_hash").count().filter("count > 1").select("row_hash")
    )
    candidate_duplicates = (
        semi_join(hashed_df, duplicate_hashes, ["row_hash"])
        .groupBy(*table.columns)
        .count()
    )
    duplicate_counts = select_metrics(candidate_duplicates, "0", "count - 1", False)
    return zero_counts.union(select_metrics(source_df, "1", "0", has_loaddate)).union(
        duplicate_counts
    )


def source_reference_check(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count null, orphaned and ambiguous references for each of ``SOURCE_RELATIONSHIPS``.

    Uses only the current rows of the wallet dimension, as the fact table does.
    """
    sources = open_sources(spark, source)
    sources = sources.replacing(wallet_dim=sources["wallet_dim"].filter("currentflag"))

    def get_key_columns(side_index: int) -> list[KeyColumns]:
        keys_by_table: dict[str, list[tuple[str, str]]] = {}
        for name, sides in SOURCE_RELATIONSHIPS.items():
            table, key = sides[side_index]
            keys_by_table.setdefault(table, []).append((name, key))
        return [
            KeyColumns(sources[table], keys) for table, keys in keys_by_table.items()
        ]

    return link_report(get_key_columns(0), {"present": get_key_columns(1)}).selectExpr(
        "link AS link_name",
        "child_rows",
        "null_rows",
        "orphan_rows",
        "single_rows",
        "multiple_rows",
        "max_parents",
    )


def source_key_profile(
    spark: SparkSession, source: SourceLocation, top: int = 10
) -> DataFrame:
    """Return the most frequent values per transaction join key, with null and duplicate counts."""
    txns = open_sources(spark, source)["txn_dim"]
    value_counts = checkpoint_if_large(
        txns.unpivot([], list(PROFILED_KEYS), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("value_rows"))
    )
    column_stats = value_counts.groupBy("column_name").agg(
        expr("sum(value_rows) AS all_rows"),
        expr("sum(if(key_value IS NULL, value_rows, 0)) AS null_rows"),
        expr("count(key_value) AS distinct_values"),
        expr("count_if(key_value IS NOT NULL AND value_rows > 1) AS repeated_values"),
    )
    # Rank nulls last and drop them afterwards, so both branches of the plan reuse the counts.
    order_by = [isnull("key_value"), desc("value_rows"), "key_value"]
    return (
        top_n_per_group(value_counts, ["column_name"], order_by, top, "value_rank")
        .filter("key_value IS NOT NULL")
        .join(column_stats, "column_name")
        .selectExpr(
            "column_name",
            "value_rank",
            "key_value",
            "value_rows",
            "value_rows / all_rows AS value_share",
            "null_rows",
            "distinct_values",
            "repeated_values",
        )
    )
