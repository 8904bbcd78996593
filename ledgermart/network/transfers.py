"""The directed graph of wallet-to-wallet transfers.

Wallet A transfers to a different wallet B if a billable sending leg of A and a billable receiving
leg of B share a reference. A many-to-many reference represents every sender-receiver pair. That
cross product is never materialized: the reference is kept as a *hub* node between its wallets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from ledgermart import codes
from ledgermart.operators.joins import lookup
from ledgermart.sources.transactions import has_type, is_billable
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

_IS_HUB = "senders > 1 AND receivers > 1"


@dataclass(frozen=True)
class Transfers:
    """The transfer graph, held in ``legs`` as one row per ``reference`` and participating ``wallet``.

    Each row also has the ``sends`` and ``receives`` flags and per-reference aggregates: the
    ``senders`` and ``receivers`` counts, ``first_sender`` and ``first_receiver``.
    """

    legs: DataFrame

    @classmethod
    def of(cls, txns: DataFrame) -> "Transfers":
        """Build the transfer graph from all transaction versions in ``txns``."""
        parties = checkpoint_if_large(
            txns.filter(is_billable() & has_type(codes.SEND_P2P, codes.RECEIVE_P2P))
            .selectExpr(
                "transactionreference AS reference",
                "walletdetailsid AS wallet",
                "txntype",
            )
            .dropna()
            .groupBy("reference", "wallet")
            .agg(
                bool_or(has_type(codes.SEND_P2P)).alias("sends"),
                bool_or(has_type(codes.RECEIVE_P2P)).alias("receives"),
            )
        )
        reference_stats = (
            parties.groupBy("reference")
            .agg(
                expr("count(*) AS wallets"),
                expr("count_if(sends) AS senders"),
                expr("count_if(receives) AS receivers"),
                expr("min(if(sends, wallet, NULL)) AS first_sender"),
                expr("min(if(receives, wallet, NULL)) AS first_receiver"),
            )
            .filter("senders > 0 AND receivers > 0 AND wallets > 1")
            .drop("wallets")
        )
        legs = lookup(
            parties, reference_stats, ["reference"], few_per_key=True, required=True
        )
        return cls(checkpoint(legs))

    def wallets(self) -> DataFrame:
        """Return each distinct ``wallet`` that sends or receives a transfer."""
        return self.legs.select("wallet").distinct()

    def direct(self) -> DataFrame:
        """Return the ``src``, ``dst`` edges of each reference with a single sender or receiver."""
        return (
            self.legs.filter(f"NOT ({_IS_HUB}) AND if(senders = 1, receives, sends)")
            .selectExpr(
                "if(senders = 1, first_sender, wallet) AS src",
                "if(senders = 1, wallet, first_receiver) AS dst",
            )
            .filter("src <> dst")
        )

    def hub_legs(self) -> DataFrame:
        """Return the legs of many-to-many references, which ``direct`` excludes."""
        return self.legs.filter(_IS_HUB)
