"""Joins from the fact table's foreign keys to the dimension attributes that reports group by."""

from pyspark.sql import DataFrame

from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.sources.catalog import Sources
from ledgermart.storage.scratch import checkpoint_if_large


def _join_dimension(
    df: DataFrame,
    key: str,
    dimension_df: DataFrame,
    attributes: tuple[str, ...],
    required: bool,
) -> DataFrame:
    lookup_df = dimension_df.selectExpr(
        f"{dimension_df.columns[0]} AS {key}", *attributes
    )
    if not fits_broadcast(lookup_df):
        # Checkpoint so that sampling for hot keys does not recompute the fact table.
        df = checkpoint_if_large(df)
    return lookup(df, lookup_df, [key], few_per_key=True, required=required)


def with_date(df: DataFrame, sources: Sources, key: str) -> DataFrame:
    """Replace the date key ``key`` with ``full_date`` from the date dimension."""
    return _join_dimension(df, key, sources["date_dim"], ("full_date",), False).drop(
        key
    )


def with_profile(df: DataFrame, sources: Sources, *attributes: str) -> DataFrame:
    """Add ``attributes`` from the wallet profile dimension, joining on ``profile_key``."""
    return _join_dimension(df, "profile_key", sources["profile_dim"], attributes, False)


def join_current_clients(
    df: DataFrame, sources: Sources, *attributes: str
) -> DataFrame:
    """Inner join to current client versions on ``client_key``, adding their ``attributes``."""
    return _join_dimension(
        df, "client_key", sources["client_dim"].filter("currentflag"), attributes, True
    )
