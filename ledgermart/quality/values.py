"""Audit fee strings, client JSON and timestamps that the fact table silently treats as missing."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgermart.functions.json_fields import with_json_diagnostics
from ledgermart.functions.money import is_unreadable_fee
from ledgermart.operators.joins import drop_matching, lookup
from ledgermart.plans.dimension_keys import (
    calendar_dates,
    calendar_minutes,
    calendar_references,
)
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.declarations import SOURCE_TABLES
from ledgermart.storage.scratch import checkpoint_if_large, new_scratch_path
from ledgermart.storage.table import VersionedTable

log = logging.getLogger(__name__)

_FINDING_COLUMNS = ("table_name", "row_key", "column_name", "raw_text")


def fee_text_quarantine(
    spark: SparkSession, source: SourceLocation, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable fee values to a quarantine table in ``output_dir`` and return them."""
    quarantine = _open_quarantine_table(
        spark, output_dir or new_scratch_path(spark, "unreadable-fees")
    )
    quarantine.replace(_find_unparseable_fees(open_sources(spark, source)))
    return quarantine.read()


def report_unreadable_fees(
    sources: Sources, output_dir: str, strict: bool = False, complete: bool = True
) -> None:
    """Quarantine unparseable fees. If any are found, warn, or raise ValueError when ``strict``.

    Overwrites the quarantine table if the sources are ``complete``, and upserts otherwise.
    """
    quarantine = _open_quarantine_table(sources.spark, output_dir)
    commit = (quarantine.replace if complete else quarantine.upsert)(
        _find_unparseable_fees(sources)
    )
    if commit and (invalid_count := quarantine.changes(commit)[1].count()):
        if strict:
            raise ValueError(
                f"{invalid_count} fee values are unreadable; see {output_dir}"
            )
        log.warning(
            "%d unreadable fee values count as missing; see %s",
            invalid_count,
            output_dir,
        )


def _open_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, key=f"struct({', '.join(_FINDING_COLUMNS)})")


def _find_unparseable_fees(sources: Sources) -> DataFrame:
    raw_fee_dfs = (
        sources[table.name]
        .selectExpr(f"string({table.first_column}) AS row_key", *table.fee_columns)
        .unpivot("row_key", list(table.fee_columns), "column_name", "raw_text")
        .withColumn("table_name", lit(table.name))
        for table in SOURCE_TABLES.values()
        if table.fee_columns
    )
    return (
        reduce(DataFrame.union, raw_fee_dfs)
        .filter(is_unreadable_fee("raw_text"))
        .groupBy(*_FINDING_COLUMNS)
        .agg(count("*").alias("occurrences"))
    )


def client_json_audit(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count rows by transaction type and client lookup outcome (matched or the failure reason)."""
    sources = open_sources(spark, source)
    parsed_txns = with_json_diagnostics(
        sources["txn_dim"],
        "clientdetails",
        "clientId",
        value="clientid",
        problem="problem",
    )
    client_stats = checkpoint_if_large(
        parsed_txns.groupBy("txntype", "problem", "clientid").agg(
            expr("count(*) AS txn_rows"),
            expr("max(length(clientdetails)) AS max_length"),
        )
    )
    known_clients = (
        sources["client_dim"].selectExpr("clientid", "'matched' AS known").distinct()
    )
    return (
        lookup(client_stats, known_clients, ["clientid"], few_per_key=True)
        .groupBy("txntype", expr("coalesce(problem, known, 'unknown') AS outcome"))
        .agg(expr("sum(txn_rows) AS txn_rows"), expr("max(max_length) AS max_length"))
    )


def calendar_gaps(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find transaction dates and minutes missing from the calendar, which produce null keys."""
    sources = open_sources(spark, source)
    reference_counts = checkpoint_if_large(
        calendar_references(sources["txn_dim"])
        .filter("day IS NOT NULL")
        .groupBy("role_name", "day", "minute")
        .count()
    )

    def find_gaps(
        dim_name: str, dim_df: DataFrame, key: str, format_expr: str
    ) -> DataFrame:
        key_counts = reference_counts.groupBy("role_name", key).agg(
            F.sum("count").alias("txn_rows")
        )
        return drop_matching(key_counts, dim_df, [key]).selectExpr(
            f"'{dim_name}' AS dimension_name",
            "role_name",
            f"{format_expr} AS missing_value",
            "txn_rows",
        )

    time_expr = "format_string('%02d:%02d:00', minute div 60, minute % 60)"
    return find_gaps("date_dim", calendar_dates(sources), "day", "string(day)").union(
        find_gaps("time_dim", calendar_minutes(sources), "minute", time_expr)
    )
