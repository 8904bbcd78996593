"""The fact table as a view, for sources too small or fast-changing to be worth materializing."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ledgermart.operators.sizing import expecting_growth
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import transaction_fact
from ledgermart.sources.catalog import Sources

_FIXED_SIZE_TABLES = (
    "date_dim",
    "time_dim",
    "profile_dim",
    "network_fees",
    "processing_prices",
)


def publish_fact_view(
    sources: Sources, name: str, clock: datetime = DEFAULT_CLOCK
) -> None:
    """Register the fact query as the temporary view ``name``, without materializing it.

    Rows inserted into a source table appear in the next read. After adding files to a source
    directory outside Spark, run ``REFRESH TABLE <name>``. Only the fixed-size tables are always
    broadcast. For the others, Spark chooses a join strategy on every read.
    """
    with expecting_growth(fixed=(sources[table] for table in _FIXED_SIZE_TABLES)):
        transaction_fact(replace(sources, live=True), clock).createOrReplaceTempView(
            name
        )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Aggregate rows, transactions and profit by creation day, as a quick check of a view."""
    return fact.groupBy("date_txn_created_key").agg(
        count("*").alias("fact_rows"),
        count_distinct("txn_key").alias("txns"),
        F.sum("total_profit").alias("profit"),
    )
