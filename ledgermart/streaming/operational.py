"""Streaming jobs for the operational feeds: bank attempts and disbursement fees."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgermart import codes
from ledgermart.functions.money import cents, parse_fee
from ledgermart.functions.timestamps import (
    interval_literal,
    seconds_between,
    time_bucket,
)
from ledgermart.operators.joins import lookup
from ledgermart.plans.tariff import PAYOUT_FEES
from ledgermart.sources.transactions import (
    CREATED,
    has_type,
    is_billable,
    with_all_versions,
)
from ledgermart.storage.rollup import BASE_VERSION, Rollup
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large
from ledgermart.storage.table import VersionedTable, month_partition_expr
from ledgermart.streaming.job import BATCH_ID, StreamJob, is_batch_applied

DAILY_FEES = Rollup(
    groups={"first_load_date": "date(first_loaddate)"},
    count="payouts",
    sums={"fees": "fee", "resent_payouts": "int(first_loaddate < last_loaddate)"},
)


def bank_payment_match_job(
    txns: DataFrame,
    attempts: DataFrame,
    folder: str,
    within: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Build a job that matches bank payments to attempts made up to ``within`` after creation.

    Results are upserted into ``<folder>/matches``. An unmatched payment gets a row with null
    attempt columns, which is replaced if an attempt arrives later. The two streams can arrive in
    any order and with any delay, so events from both are stored on arrival.
    """
    spark = txns.sparkSession
    history = VersionedTable(
        spark, f"{folder}/seen", "txndetailsid", month_partition_expr("time")
    )
    matches = VersionedTable(
        spark, f"{folder}/matches", "txn_key", month_partition_expr(CREATED)
    )
    payment_events = txns.filter(
        is_billable() & has_type(codes.SEND_BANK_PAYMENT)
    ).selectExpr("txndetailsid", "id AS txn_key", f"{CREATED} AS time")
    attempt_events = attempts.filter("originaltransactionid IS NOT NULL").selectExpr(
        "originaltransactionid AS txndetailsid", "banktxnid", "createdat AS time"
    )
    events = payment_events.unionByName(
        attempt_events, allowMissingColumns=True
    ).filter("time IS NOT NULL")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(history, batch_id):
            history.append(batch, {BATCH_ID: batch_id})
        _, new_events = history.changes(history.head)
        affected = checkpoint_if_large(
            with_all_versions(new_events, history.read()).distinct()
        )
        matches.upsert(_match_payments_to_attempts(affected, within))

    return StreamJob(events, process_batch, matches, folder, hidden=(CREATED,))


def _match_payments_to_attempts(events: DataFrame, within: timedelta) -> DataFrame:
    """Range-join payments to attempts, comparing only rows in the same or adjacent time buckets."""
    bucketed = events.withColumn("slot", time_bucket("time", within))
    payments = bucketed.filter("txn_key IS NOT NULL").drop("banktxnid")
    attempts = bucketed.filter("txn_key IS NULL").select(
        "txndetailsid",
        "banktxnid",
        expr("time AS attempted"),
        (col("time") - interval_literal(within)).alias("earliest"),
        expr("explode(array(slot - 1, slot)) AS slot"),
    )
    range_condition = "time BETWEEN earliest AND attempted"
    return lookup(
        payments, attempts, ["txndetailsid", "slot"], where=range_condition
    ).select(
        "txn_key",
        "banktxnid",
        seconds_between("time", "attempted").alias("delay_seconds"),
        col("time").alias(CREATED),
    )


def disbursement_fees_job(payouts: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains daily payout fee totals in ``<folder>/daily_fees``.

    The feed contains duplicates and corrections. Each payout is counted once, on its first load
    date, with the fee from its latest load.
    """
    spark = payouts.sparkSession
    latest_payouts = VersionedTable(
        spark,
        f"{folder}/payouts",
        "disbursementtxnid",
        month_partition_expr("first_loaddate"),
    )
    daily_fees = DAILY_FEES.table(spark, f"{folder}/daily_fees")
    loads = (
        payouts.filter("loaddate IS NOT NULL")
        .withColumns(
            {name: parse_fee(name) for name in ("employeefees", "transactionfees")}
        )
        .select(
            "disbursementtxnid",
            expr("loaddate AS first_loaddate"),
            expr("loaddate AS last_loaddate"),
            cents(PAYOUT_FEES).alias("fee"),
        )
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        latest_payouts.merge(checkpoint(batch, spark), _combine_loads)
        DAILY_FEES.update(daily_fees, latest_payouts)

    return StreamJob(loads, process_batch, daily_fees, folder, hidden=(BASE_VERSION,))


def _combine_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy("disbursementtxnid").agg(
        expr("min(first_loaddate) AS first_loaddate"),
        expr("max(last_loaddate) AS last_loaddate"),
        expr("max_by(fee, struct(last_loaddate, fee)) AS fee"),
    )
