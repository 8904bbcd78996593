"""A denormalized table of the fact and its dimensions, which analysts can query without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.plans.fact import UNROUNDED_TOTALS, select_fact_columns
from ledgermart.quality.fact_integrity import RELATIONSHIPS
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.storage.scratch import (
    checkpoint_if_large,
    new_scratch_path,
    short_lived_checkpoints,
)
from ledgermart.storage.table import VersionedTable, month_partition_expr

_TRANSACTION_ATTRIBUTES = (
    "txndetailsid",
    "txntype",
    "transactiondomain",
    "transactionstatus",
)
# Maps each foreign key to the attributes that replace it, as {output column: dimension column}.
_PARTY_ATTRIBUTES = {
    "wallet_key": {"walletid": "walletid", "partnerid": "partnerid"},
    "profile_key": {"profile_name": "profile_name"},
    "client_key": {
        "clientid": "clientid",
        "clientname": "clientname",
        "industry": "industry",
    },
    "employee_key": {"employer_clientid": "clientid"},
}
_CALENDAR_ATTRIBUTES = {
    f"{kind}_txn_{role}_key": {f"{role}_{kind}": f"full_{kind}"}
    for role in ("created", "modified", "commit")
    for kind in ("date", "time")
}
_MEASURES = ("amount", *(f"total_{name}" for name in UNROUNDED_TOTALS), "total_profit")


@short_lived_checkpoints()
def fact_reporting_table(
    spark: SparkSession,
    source: SourceLocation,
    fact: DataFrame | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write the denormalized fact table and return the stored result.

    The table at ``path`` (by default a new shared scratch path) is overwritten in one commit and
    partitioned by creation month.
    """
    path = path or new_scratch_path(spark, "reporting")
    table = VersionedTable(
        spark,
        path,
        "txn_key",
        month_partition_expr("created_date"),
        cluster="created_date",
        in_place=True,
    )
    table.replace(denormalize_fact(open_sources(spark, source), fact))
    return table.read()


def denormalize_fact(sources: Sources, fact: DataFrame | None = None) -> DataFrame:
    """Left join the referenced dimension rows, current or not, returning one row per fact row."""
    attributes = _PARTY_ATTRIBUTES | _CALENDAR_ATTRIBUTES
    dimensions = {
        key: sources[relationship.parent].selectExpr(
            f"{relationship.parent_key} AS {key}",
            *(
                f"{source_column} AS {name}"
                for name, source_column in attributes[key].items()
            ),
        )
        for relationship in RELATIONSHIPS
        for key in relationship.columns
        if key in attributes
    }
    fact_columns = ("txn_key", "is_employee", *_MEASURES, *attributes)
    if fact is None:
        fact_df = _build_with_party_attributes(sources, fact_columns)
        dimensions = {key: dimensions[key] for key in _CALENDAR_ATTRIBUTES}
    else:
        fact_df = select_fact_columns(
            sources, fact, *fact_columns, attributes=_TRANSACTION_ATTRIBUTES
        )
    shuffle_join_keys = {
        key
        for key, dimension_df in dimensions.items()
        if not fits_broadcast(dimension_df)
    }
    if shuffle_join_keys:
        fact_df = checkpoint_if_large(fact_df)
    # Run the shuffle joins first, while the rows are still narrow.
    joined_df = fact_df
    for key in sorted(dimensions, key=lambda key: key not in shuffle_join_keys):
        hot_keys = HotKeys(fact_df, [key])
        joined_df = lookup(
            joined_df,
            dimensions[key],
            [key],
            few_per_key=True,
            identity=["txn_key"],
            hot=hot_keys,
        )
    return joined_df.select(
        "txn_key",
        *_TRANSACTION_ATTRIBUTES,
        *(name for columns in _PARTY_ATTRIBUTES.values() for name in columns),
        "is_employee",
        *(name for columns in _CALENDAR_ATTRIBUTES.values() for name in columns),
        *_MEASURES,
    )


def _build_with_party_attributes(
    sources: Sources, columns: tuple[str, ...]
) -> DataFrame:
    """Build the fact's ``columns`` plus party attributes, without joining the dimensions twice.

    The fact build passes each dimension's ``id`` through unchanged, so the attributes are packed
    into that column as a struct.
    """
    parent_tables = {
        key: relationship.parent
        for relationship in RELATIONSHIPS
        for key in relationship.columns
    }
    for key, attributes in _PARTY_ATTRIBUTES.items():
        fields = (
            col(source_column).alias(name) for name, source_column in attributes.items()
        )
        party_df = sources[parent_tables[key]].withColumn("id", struct("id", *fields))
        sources = sources.replacing(**{parent_tables[key]: party_df})
    fields = (
        f"{key}.{name}"
        for key, attributes in _PARTY_ATTRIBUTES.items()
        for name in attributes
    )
    return select_fact_columns(
        sources, None, *columns, *fields, attributes=_TRANSACTION_ATTRIBUTES
    )
