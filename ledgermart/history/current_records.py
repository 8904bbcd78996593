"""Build the fact table from current records only, avoiding join fan-out from old versions."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.versions import get_latest_rows
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import transaction_fact
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.declarations import OPERATIONAL, SOURCE_TABLES
from ledgermart.sources.transactions import latest_versions
from ledgermart.storage.scratch import checkpoint

# DuckDB SQL equivalent of ``current_records`` for each table's ``{rows}``. DuckDB sorts nulls last.
CURRENT_RECORDS_SQL = {
    "txn_dim": """FROM {rows} QUALIFY txndetailsid IS NULL OR 1 = rank() OVER (
        PARTITION BY txndetailsid ORDER BY transaction_modifiedat_local DESC, id DESC)""",
    "wallet_dim": """SELECT * REPLACE (true AS currentflag) FROM {rows}
        QUALIFY 1 = rank() OVER (PARTITION BY walletid ORDER BY validfrom DESC, id DESC)""",
    "client_dim": """FROM {rows} QUALIFY 1 = rank() OVER (
        PARTITION BY clientid ORDER BY currentflag IS TRUE DESC, loaddate DESC, id DESC)""",
    "bank_payment_txns": """FROM {rows}
        QUALIFY 1 = rank() OVER (PARTITION BY banktxnid ORDER BY loaddate DESC)""",
    "bank_payments": """FROM {rows}
        QUALIFY 1 = rank() OVER (PARTITION BY bankpaymentid ORDER BY loaddate DESC)""",
    "disbursement_txns": """FROM {rows}
        QUALIFY 1 = rank() OVER (PARTITION BY disbursementtxnid ORDER BY loaddate DESC)""",
}


def current_records(sources: Sources) -> Sources:
    """Deduplicate ``sources`` to the current record per transaction, wallet, client and detail.

    Wallets use their latest version, regardless of ``currentflag``. Clients use the version
    flagged current, falling back to the most recently loaded one.
    """
    txns = sources["txn_dim"]
    wallets = _get_latest_versions(sources["wallet_dim"], "walletid", "validfrom, id")
    clients = _get_latest_versions(
        sources["client_dim"], "clientid", "currentflag IS TRUE, loaddate, id"
    )
    deduped = {
        "txn_dim": latest_versions(txns, txns.columns, lit(True)),
        "wallet_dim": wallets.withColumn("currentflag", lit(True)),
        "client_dim": clients,
        **{
            table.name: get_latest_rows(sources[table.name], table.first_column)
            for table in SOURCE_TABLES.values()
            if table.group == OPERATIONAL
        },
    }
    checkpointed = run_concurrently(
        sources.spark, *(partial(checkpoint, df) for df in deduped.values())
    )
    return sources.replacing(**dict(zip(deduped, checkpointed)))


def fact_from_current_records(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Build the fact table without duplicates caused by old versions or re-synced rows.

    A transaction still has multiple rows for genuine one-to-many matches, such as two attempts.
    """
    return transaction_fact(current_records(open_sources(spark, source)), clock)


def _get_latest_versions(versions: DataFrame, key: str, order_by: str) -> DataFrame:
    latest = max_by(struct(*versions.columns), expr(f"struct({order_by})"))
    return versions.groupBy(key).agg(latest.alias("last")).select("last.*")
