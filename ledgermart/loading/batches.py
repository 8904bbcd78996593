"""Build fact rows for a batch of transactions at a cost proportional to the batch size."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.joins import semi_join_materialized
from ledgermart.operators.key_filter import prefilter_by_key
from ledgermart.operators.sizing import estimated_bytes, fits_broadcast, is_small
from ledgermart.plans.fact import TXN_COLUMNS, transaction_fact
from ledgermart.sources.catalog import Sources
from ledgermart.sources.transactions import is_billable
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

# Callback that receives a batch's sources and may raise to reject them.
SourceValidator = Callable[[Sources], None]

# Minimum ratio of table size to retained size at which pruning is worth a shuffle.
_SHUFFLE_SIZE_RATIO = 32
# Minimum ratio of history size to batch size at which materializing the batch saves enough I/O.
_COPY_SIZE_RATIO = 8


def build_fact_rows(
    txns: DataFrame,
    sources: Sources,
    clock: datetime,
    validator: SourceValidator | None = None,
) -> DataFrame:
    """Build the fact rows for ``txns``, a subset of the transaction source.

    The rows match those of a full build: charges are derived from all versions of a transaction.
    """
    return _build_batch_fact(
        checkpoint_if_large(txns.select(*TXN_COLUMNS)), sources, clock, validator
    )


def build_fact_rows_where(
    predicate: Column,
    sources: Sources,
    clock: datetime,
    validator: SourceValidator | None = None,
) -> DataFrame:
    """Like ``build_fact_rows``, for the transaction versions that match ``predicate``.

    A batch that covers a large share of the history is read directly instead of checkpointed.
    """
    history = sources["txn_dim"]
    txns = history.filter(predicate)
    if _is_large_share(txns, history):
        return _build_batch_fact(txns.select(*TXN_COLUMNS), sources, clock, validator)
    return build_fact_rows(txns, sources, clock, validator)


def _is_large_share(txns: DataFrame, history: DataFrame) -> bool:
    return not is_small(history) and txns.count() * _COPY_SIZE_RATIO > history.count()


def _build_batch_fact(
    txns: DataFrame,
    sources: Sources,
    clock: datetime,
    validator: SourceValidator | None,
) -> DataFrame:
    billable = sources["txn_dim"].filter(is_billable()).drop("clientdetails")
    charge_txns = _filter_to_referenced(
        billable, "txndetailsid", txns, "txndetailsid", always=bool(validator)
    )
    if charge_txns is billable and not is_small(billable):
        # False positives are harmless: charges for other transactions match no row in the join.
        charge_txns = prefilter_by_key(billable, txns, "txndetailsid")
    return transaction_fact(
        _prune_sources(sources, txns, charge_txns, validator), clock, txns=txns
    )


def build_affected_fact_rows(
    predicate: Column,
    sources: Sources,
    clock: datetime,
    validator: SourceValidator | None = None,
) -> DataFrame:
    """Build fact rows for versions matching ``predicate`` and any whose charges they may affect."""
    history = sources["txn_dim"]
    txns = history.filter(predicate)
    other_txns = history.filter(~predicate.eqNullSafe(True))
    txn_ids = checkpoint_if_large(txns.select("txndetailsid"))
    related = semi_join_materialized(other_txns, txn_ids, "txndetailsid")
    if _is_large_share(txns, history):
        versions = txns.unionByName(checkpoint(related, dense=True))
    else:
        versions = checkpoint(txns.unionByName(related), dense=True)
    return fact_rows_of_whole_transactions(versions, sources, clock, validator)


def fact_rows_of_whole_transactions(
    versions: DataFrame,
    sources: Sources,
    clock: datetime,
    validator: SourceValidator | None = None,
) -> DataFrame:
    """Build the fact rows for complete transaction histories.

    ``versions`` must be materialized and contain every version of each of its transactions.
    """
    return transaction_fact(
        _prune_sources(sources, versions, versions, validator), clock
    )


def _prune_sources(
    sources: Sources,
    txns: DataFrame,
    charge_txns: DataFrame,
    validator: SourceValidator | None,
) -> Sources:
    """Prune ``sources`` to the parties of ``txns``, plus ``charge_txns`` and their details."""
    prune = partial(_filter_to_referenced, always=bool(validator))

    def prune_bank_details() -> dict[str, DataFrame]:
        attempts = prune(
            sources["bank_payment_txns"],
            "originaltransactionid",
            charge_txns,
            "txndetailsid",
        )
        batches = prune(
            sources["bank_payments"], "bankpaymentid", attempts, "bankpaymentid"
        )
        return {"bank_payment_txns": attempts, "bank_payments": batches}

    def prune_payouts() -> dict[str, DataFrame]:
        table = sources["disbursement_txns"]
        key = "wallettransactionreference"
        return {
            "disbursement_txns": prune(table, key, charge_txns, "transactionreference")
        }

    def prune_parties() -> dict[str, DataFrame]:
        current_wallets = sources["wallet_dim"].filter("currentflag")
        wallets = prune(current_wallets, "walletid", txns, "walletdetailsid")
        employments = prune(
            sources["employee_dim"], "employee_mobile", wallets, "walletnumber"
        )
        return {"wallet_dim": wallets, "employee_dim": employments}

    pruned = sources.replacing(txn_dim=charge_txns)
    for tables in run_concurrently(
        sources.spark, prune_bank_details, prune_payouts, prune_parties
    ):
        pruned = pruned.replacing(**tables)
    if validator:
        validator(pruned)
    return pruned


def _filter_to_referenced(
    table: DataFrame, key: str, rows: DataFrame, reference: str, always: bool
) -> DataFrame:
    """Semi-join a large ``table`` to the keys referenced by ``rows``, scanning it once.

    Unless ``always`` is set, skip the join if it would shuffle more data than the build itself.
    """
    if is_small(table):
        return table
    keys = rows.selectExpr(f"{reference} AS {key}")
    is_selective = estimated_bytes(keys) * _SHUFFLE_SIZE_RATIO <= estimated_bytes(
        table.select(key)
    )
    if always or is_selective or fits_broadcast(keys):
        return checkpoint(semi_join_materialized(table, keys, key), dense=True)
    return table
