"""Forecast of next month's daily transaction counts, which drive network and processing fees.

Each type's count is modelled as its recent level times day-of-week and day-of-month seasonal
factors; the latter captures paydays. The level and factors are medians, so they are robust to
one-off spikes without clipping any counts. Each month is weighted by its number of days with rows,
so an isolated placeholder date has almost no influence.

Transactions are aggregated by type and day first, and the date spine skips older empty months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    dayofweek,
    expr,
    isnotnull,
    lit,
    median,
    percentile,
    when,
)

from ledgermart.functions.timestamps import date_of, truncate_to_month
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, is_billable
from ledgermart.storage.scratch import checkpoint_if_large

RECENT_DAYS = 56
# Additive smoothing: this pseudocount shrinks each day's observed-to-expected ratio towards 1.
_PRIOR_ROWS = 1


def daily_volume_forecast(
    spark: SparkSession, source: SourceLocation, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Return forecast and actual billable rows per type and day of ``month``, fit on earlier data.

    ``baseline_rows``, the mean of the same weekday over the last eight weeks, is a benchmark.
    """
    start = f"DATE '{month.replace(day=1)}'"
    weekday = dayofweek("day")
    monthday = dayofmonth("day")
    is_recent = expr(f"day >= {start} - {RECENT_DAYS} AND day < {start}")
    observed = col("known")
    trend = col("trend")
    seasonality = col("seasonality")
    month_window = _among(truncate_to_month("day"))
    week_window = _among(expr(f"floor(datediff(day, {start}) / 7)"))
    weekly_level = F.sum(observed).over(week_window) / F.sum(seasonality).over(
        week_window
    )
    return (
        _daily_counts(open_sources(spark, source)["txn_dim"], start)
        .repartition("txntype")
        .withColumn("known", expr(f"if(day < {start}, actual_rows, NULL)"))
        .withColumn("trend", avg(observed).over(month_window))
        .withColumn("votes", count_if(observed > 0).over(month_window))
        .withColumn("by_weekday", _seasonal_factor(trend, weekday))
        .withColumn(
            "by_monthday", _seasonal_factor(trend * col("by_weekday"), monthday)
        )
        .withColumn("by_weekday", _seasonal_factor(trend * col("by_monthday"), weekday))
        .withColumn("seasonality", expr("by_weekday * by_monthday"))
        .withColumn("level", when(is_recent, weekly_level))
        .select(
            "txntype",
            expr("day AS forecast_date"),
            "actual_rows",
            avg(when(is_recent, observed)).over(_among(weekday)).alias("baseline_rows"),
            (median("level").over(_among()) * seasonality).alias("forecast_rows"),
        )
        .filter(f"forecast_date >= {start}")
    )


def _among(*partition_cols: Column) -> WindowSpec:
    return Window.partitionBy("txntype", *partition_cols)


def _seasonal_factor(expected: Column, season_key: Column) -> Column:
    """Return the weighted median ratio of observed to ``expected`` counts per ``season_key``."""
    ratio = (col("known") + _PRIOR_ROWS) / (expected + _PRIOR_ROWS)
    return coalesce(
        percentile(ratio, 0.5, col("votes")).over(_among(season_key)), lit(1)
    )


def _daily_counts(txns: DataFrame, start: str) -> DataFrame:
    """Return zero-filled daily ``actual_rows`` for each type seen before ``start``.

    Covers the forecast month, the recent months, and all earlier months in which the type has rows.
    """
    counts = checkpoint_if_large(
        txns.filter(is_billable() & isnotnull("txntype") & isnotnull(CREATED))
        .groupBy("txntype", date_of(CREATED).alias("day"))
        .agg(count("*").alias("actual_rows"))
    )
    recent_months = (
        f"sequence(trunc({start} - {RECENT_DAYS}, 'month'), {start}, INTERVAL 1 MONTH)"
    )
    return (
        counts.filter(f"day < {start}")
        .selectExpr(
            "txntype",
            f"explode(array_append({recent_months}, trunc(day, 'month'))) AS month",
        )
        .distinct()
        .selectExpr(
            "txntype", "month", "explode(sequence(0, day(last_day(month)) - 1)) AS days"
        )
        .selectExpr("txntype", "month + days AS day")
        .join(counts, ["txntype", "day"], "left")
        .fillna(0, ["actual_rows"])
    )
