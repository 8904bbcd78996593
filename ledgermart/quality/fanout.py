"""Detect join fan-out, where one transaction matches multiple lookup rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.parties import with_client_id


@dataclass(frozen=True)
class _JoinSpec:
    """An equi-join from a transaction's ``keys`` to ``their_keys`` in ``table``."""

    table: str
    keys: tuple[str, ...]
    their_keys: tuple[str, ...]
    where: str = "true"


_LOOKUPS = {
    "versions": _JoinSpec("txn_dim", ("txndetailsid",), ("txndetailsid",)),
    "wallet_rows": _JoinSpec(
        "wallet_dim", ("walletdetailsid",), ("walletid",), "currentflag"
    ),
    "client_rows": _JoinSpec("client_dim", ("clientid",), ("clientid",)),
    "fee_rows": _JoinSpec(
        "network_fees",
        ("txntype", "transactiondomain"),
        ("transactiontype", "transactiondomain"),
    ),
    "bank_rows": _JoinSpec(
        "bank_payment_txns", ("txndetailsid",), ("originaltransactionid",)
    ),
    "disbursement_rows": _JoinSpec(
        "disbursement_txns", ("transactionreference",), ("wallettransactionreference",)
    ),
}


def fanout_cause_audit(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return transactions with multiple matches in any lookup, with the match count per lookup.

    Multiple matches inflate fact rows or profit. Lookup rows are counted per key before the join,
    so the audit itself never fans out.
    """
    sources = open_sources(spark, source)
    txns = sources["txn_dim"]
    df = with_client_id(txns).withColumnRenamed("id", "txn_key")
    hot_keys = {
        spec.keys: HotKeys(txns, spec.keys, with_client_id)
        for spec in _LOOKUPS.values()
    }
    # Sort by join key so that consecutive lookups on the same key share a shuffle.
    for name, spec in sorted(_LOOKUPS.items(), key=lambda item: item[1].keys):
        join_keys = spec.keys
        lookup_df = sources[spec.table].filter(spec.where)
        match_counts = (
            lookup_df.groupBy(*spec.their_keys).count().toDF(*join_keys, name)
        )
        df = lookup(
            df,
            match_counts,
            join_keys,
            few_per_key=True,
            identity=["txn_key"],
            hot=hot_keys[join_keys],
        )
    return df.select("txn_key", *_LOOKUPS).fillna(0).filter(greatest(*_LOOKUPS) > 1)
