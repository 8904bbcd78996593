"""Restate existing fact rows after changes that the incremental watermark does not detect."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from ledgermart.functions.money import total
from ledgermart.functions.packing import pack_text, unpack_text
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.loading.batches import build_fact_rows
from ledgermart.loading.runs import open_validated_target, run_load
from ledgermart.loading.target import WATERMARK, FactTable
from ledgermart.operators.joins import drop_matching, semi_join, semi_join_materialized
from ledgermart.operators.sizing import repartition_by_keys, estimate_shuffle_partitions
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import TXN_COLUMNS
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.parties import current_wallets, with_client_id
from ledgermart.sources.transactions import CREATED
from ledgermart.storage.scratch import (
    checkpoint_if_large,
    new_scratch_path,
    short_lived_checkpoints,
)
from ledgermart.storage.table import Commit


@short_lived_checkpoints()
def reload_transactions(
    target: FactTable, sources: Sources, txns: DataFrame, clock: datetime
) -> Commit | None:
    """Rebuild and upsert the fact rows for ``txns``. Either side may have multiple rows per key."""
    metadata = {WATERMARK: target.mark().isoformat()}
    return target.upsert(
        build_fact_rows(txns, sources, clock), metadata, ids_follow_keys=True
    )


def backfill_month(
    target: FactTable, sources: Sources, month: date, clock: datetime
) -> Commit | None:
    """Restate the transactions created in ``month``, e.g. after a fee schedule correction."""
    start = datetime.combine(month.replace(day=1), time())
    end = (start + timedelta(days=31)).replace(day=1)
    in_month = (col(CREATED) >= timestamp_ntz_literal(start)) & (
        col(CREATED) < timestamp_ntz_literal(end)
    )
    return reload_transactions(
        target, sources, sources["txn_dim"].filter(in_month), clock
    )


@short_lived_checkpoints()
def refresh_late_details(
    target: FactTable, sources: Sources, since: datetime, clock: datetime
) -> Commit | None:
    """Restate the transactions referenced by bank or payout details loaded after ``since``.

    Details with a null loaddate are treated as late-arriving. All versions of an affected
    transaction are restated because they share the same charges.
    """
    is_late = _is_loaded_after(since)
    history = sources["txn_dim"]
    attempts = sources["bank_payment_txns"]
    late_batches = _keys(sources["bank_payments"].filter(is_late), "bankpaymentid")
    late_attempts = attempts.filter(is_late).union(
        semi_join(attempts, late_batches, ["bankpaymentid"])
    )
    late_payouts = sources["disbursement_txns"].filter(is_late)
    references = _keys(
        late_payouts, "wallettransactionreference AS transactionreference"
    )
    txns_with_id = history.filter("txndetailsid IS NOT NULL")
    payout_txns = semi_join(
        txns_with_id.select("txndetailsid", *references.columns),
        references,
        references.columns,
    )
    null_id_txns = semi_join(
        history.filter("txndetailsid IS NULL"), references, references.columns
    )

    affected_ids = payout_txns.select("txndetailsid").union(
        late_attempts.select("originaltransactionid")
    )
    affected_ids = _keys(affected_ids, "txndetailsid")
    txns = semi_join(txns_with_id.select(*TXN_COLUMNS), affected_ids, ["txndetailsid"])
    txns = txns.union(null_id_txns.select(*TXN_COLUMNS))
    return reload_transactions(target, sources, txns, clock)


@short_lived_checkpoints()
def refresh_changed_dimensions(
    target: FactTable, sources: Sources, since: datetime, clock: datetime
) -> Commit | None:
    """Restate the transactions whose wallet, employee or client was loaded after ``since``.

    Fact rows keep the dimension keys that were current at build time. Without this refresh, a new
    wallet version or an employment end date applies only to transactions loaded afterwards.
    """
    is_changed = _is_loaded_after(since)
    history = sources["txn_dim"].select(*TXN_COLUMNS)
    wallets = sources["wallet_dim"]
    mobiles = _keys(
        sources["employee_dim"].filter(is_changed), "employee_mobile AS walletnumber"
    )
    employee_wallets = semi_join(current_wallets(sources), mobiles, ["walletnumber"])
    wallet_ids = employee_wallets.select("walletdetailsid").union(
        wallets.filter(is_changed).select("walletid")
    )
    client_ids = _keys(sources["client_dim"].filter(is_changed), "clientid")

    wallet_ids = _keys(wallet_ids, "walletdetailsid")
    txns_with_client = with_client_id(history.filter("clientdetails IS NOT NULL"))
    client_txns = checkpoint_if_large(
        semi_join(txns_with_client, client_ids, ["clientid"])[history.columns]
    )
    wallet_txns = semi_join(history, wallet_ids, ["walletdetailsid"])
    txns = wallet_txns.union(
        drop_matching(client_txns, wallet_ids, ["walletdetailsid"])
    )
    return reload_transactions(target, sources, txns, clock)


@short_lived_checkpoints()
def drop_outdated_clients(
    target: FactTable, sources: Sources, clock: datetime
) -> Commit | None:
    """Restate transactions that reference an outdated client version, using current clients only.

    The fact build joins to every client version, so a transaction fans out to one row per version.
    """
    clients = sources["client_dim"]
    outdated_keys = _keys(clients.filter("currentflag IS NOT TRUE"), "id AS client_key")
    existing = (
        target.read().filter("client_key IS NOT NULL").select("txn_key", "client_key")
    )
    affected_ids = _keys(
        semi_join(existing, outdated_keys, ["client_key"]), "txn_key AS id"
    )
    txns = semi_join_materialized(
        sources["txn_dim"].select(*TXN_COLUMNS), affected_ids, "id"
    )
    filtered_sources = sources.replacing(client_dim=clients.filter("currentflag"))
    return reload_transactions(target, filtered_sources, txns, clock)


def _is_loaded_after(since: datetime) -> Column:
    return isnull("loaddate") | (col("loaddate") > timestamp_ntz_literal(since))


def _keys(df: DataFrame, key: str) -> DataFrame:
    """Select the SQL expression ``key``, checkpointing if large so joins see its actual size."""
    return checkpoint_if_large(df.selectExpr(key))


def fact_key_upsert(
    spark: SparkSession,
    source: SourceLocation,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK + timedelta(days=1),
) -> DataFrame:
    """Drop outdated client versions from ``<output_dir>/fact`` (built if missing) and return it."""
    sources = open_sources(spark, source)
    target = open_validated_target(
        sources, output_dir or new_scratch_path(spark, "build")
    )
    if not target.exists():
        run_load(target, sources, min(clock, DEFAULT_CLOCK))
    drop_outdated_clients(target, sources, clock)
    return target.read()


def refresh_and_compare(
    target: FactTable, sources: Sources, clock: datetime
) -> DataFrame:
    """Run a full refresh of a stale target and return the transactions that changed."""
    stale = target.read()
    run_load(target, sources, clock, full_refresh=True)
    return compare_facts(stale, target.read())


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return txn_keys whose row count or profit differs, as 'added', 'removed' or 'restated'."""
    old = before.selectExpr("txn_key", "total_profit", "true AS is_old")
    new = after.selectExpr("txn_key", "total_profit", "false AS is_old")
    combined = old.union(new).withColumn("txn_key", pack_text("txn_key"))
    # Each key has few rows, so partial aggregation before the shuffle would only waste memory.
    return (
        repartition_by_keys(combined, estimate_shuffle_partitions(combined), "txn_key")
        .groupBy("txn_key")
        .agg(
            expr("count_if(is_old) AS rows_before"),
            expr("count_if(NOT is_old) AS rows_after"),
            total("total_profit", where=col("is_old")).alias("profit_before"),
            total("total_profit", where=~col("is_old")).alias("profit_after"),
        )
        .filter("rows_before <> rows_after OR profit_before <> profit_after")
        .withColumn("txn_key", unpack_text("txn_key"))
        .selectExpr(
            "txn_key",
            """CASE WHEN rows_before = 0 THEN 'added'
                    WHEN rows_after = 0 THEN 'removed'
                    ELSE 'restated' END AS change""",
            "* EXCEPT (txn_key)",
        )
    )
