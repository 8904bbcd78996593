"""Merge the append-only sync of an operational table into a table of current records.

The sync delivers both duplicate rows and updated versions of earlier rows. Without deduplication,
they cause join fan-out in the fact table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.operators.versions import get_latest_rows
from ledgermart.sources.declarations import SourceTable
from ledgermart.storage.scratch import checkpoint_if_large
from ledgermart.storage.table import VersionedTable, month_partition_expr


def merge_sync_batch(
    spark: SparkSession, table: SourceTable, batch_df: DataFrame, path: str
) -> DataFrame:
    """Merge ``batch_df`` into the current records of ``table`` at ``path`` and return all records.

    For each key, the distinct rows with the latest ``loaddate`` are kept unchanged. The merge is
    idempotent and handles out-of-order batches: an older row never replaces a newer one.
    """
    target_table = VersionedTable(
        spark,
        path,
        key=table.first_column,
        partition=month_partition_expr("loaddate"),
        schema=StructType.fromDDL(table.ddl),
    )
    target_table.merge(
        batch_df,
        lambda df: get_latest_rows(checkpoint_if_large(df), table.first_column),
    )
    return target_table.read()
