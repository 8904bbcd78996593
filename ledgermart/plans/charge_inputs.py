"""Lookup inputs for transaction charge rules: fee schedules and operational details."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull

from ledgermart.functions.money import cents, parse_fee
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.sources.catalog import Sources
from ledgermart.sources.declarations import (
    BANK_PAYMENT_TXNS,
    BANK_PAYMENTS,
    DISBURSEMENT_TXNS,
    SourceTable,
)
from ledgermart.sources.transactions import CREATED


@dataclass(frozen=True)
class FeeSchedule:
    """A manually maintained fee table whose ``entries`` join to transactions on ``keys``."""

    entries: Callable[[Sources, datetime], DataFrame]
    keys: tuple[str, ...]
    in_force: str = "true"


@dataclass(frozen=True)
class DetailSource:
    """An operational ``table`` whose ``reference`` column joins to a transaction's ``key``.

    Attributes:
        batches: optional table of additional batch-level fees, joined on its first column.
    """

    table: SourceTable
    reference: str
    key: str
    batches: SourceTable | None = None

    def records(self, sources: Sources) -> DataFrame:
        """Return each record's ``reference`` and fees as doubles, left-joined to its batch rows."""
        reference_expr = f"{self.reference} AS reference"
        if not self.batches:
            return read_typed_fees(sources, self.table, reference_expr)
        batch_key = self.batches.first_column
        batches = sources.stage(
            read_typed_fees(sources, self.batches, batch_key).distinct()
        )
        records = read_typed_fees(sources, self.table, reference_expr, batch_key)
        return lookup(records, batches, [batch_key]).drop(batch_key)

    def hot_references(self, sources: Sources, weight: int) -> HotKeys:
        """Return the references that are hot keys, counting only records with distinct fees."""
        fees = sources[self.table.name].select(self.reference, *self.table.fee_columns)
        fees_with_reference = fees.filter(isnotnull(self.reference))
        return HotKeys(
            fees_with_reference,
            [self.reference],
            lambda sample: sample.distinct(),
            weight,
        )


def read_typed_fees(sources: Sources, table: SourceTable, *exprs: str) -> DataFrame:
    """Select the SQL ``exprs`` from an operational table, plus its fees parsed as doubles."""
    fee_cols = (parse_fee(name).alias(name) for name in table.fee_columns)
    return sources[table.name].select(*map(expr, exprs), *fee_cols)


def _network_fees(sources: Sources, _clock: datetime) -> DataFrame:
    """Return the distinct fees per transaction type and domain; ``scheduled`` flags a join match."""
    fees = sources["network_fees"].select(
        expr("transactiontype AS txntype"),
        "transactiondomain",
        expr("true AS scheduled"),
        expr("double(amount) AS network_fee"),
        cents("amount").alias("fee_before_vat"),
        cents("amount * vat").alias("fee_after_vat"),
    )
    return fees.distinct()


def _processing_prices(sources: Sources, clock: datetime) -> DataFrame:
    """Return processor prices with their validity periods. Open-ended periods end at ``clock``."""
    return sources["processing_prices"].select(
        expr("transactiontype AS txntype"),
        "entity",
        "protocol",
        "price",
        expr("createdat AS priced_from"),
        coalesce("endedat", timestamp_ntz_literal(clock)).alias("priced_to"),
    )


NETWORK_FEES = FeeSchedule(_network_fees, ("txntype", "transactiondomain"))
PROCESSING_PRICES = FeeSchedule(
    _processing_prices,
    ("txntype",),
    in_force=f"{CREATED} BETWEEN priced_from AND priced_to",
)
BANK_ATTEMPTS = DetailSource(
    BANK_PAYMENT_TXNS, "originaltransactionid", "txndetailsid", BANK_PAYMENTS
)
PAYOUTS = DetailSource(
    DISBURSEMENT_TXNS, "wallettransactionreference", "transactionreference"
)
