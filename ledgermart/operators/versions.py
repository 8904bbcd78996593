"""Deduplicate append-only records to their latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def get_latest_rows(
    df: DataFrame, key: str, timestamp_col: str = "loaddate"
) -> DataFrame:
    """Return the distinct rows with the latest ``timestamp_col`` per ``key``; null is oldest.

    Distinct rows that tie on the timestamp are all kept. Exact duplicates are removed map-side
    before the shuffle, so heavily duplicated records don't cause skew.
    """
    rank = F.rank().over(
        Window.partitionBy(key).orderBy(desc_nulls_last(timestamp_col))
    )
    return df.distinct().withColumn("_place", rank).filter("_place = 1").drop("_place")
