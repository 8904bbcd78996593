"""Lookups and join keys that link transactions to wallets, employees and clients."""

from pyspark.sql import DataFrame

from ledgermart.functions.json_fields import with_json_field
from ledgermart.sources.catalog import Sources


def with_client_id(txns: DataFrame) -> DataFrame:
    """Add ``clientid``, extracted from the top-level ``clientId`` in the ``clientdetails`` JSON."""
    return with_json_field(txns, "clientdetails", "clientId", "clientid")


def current_wallets(sources: Sources) -> DataFrame:
    """Return current wallet versions, keyed by ``walletdetailsid`` for joining to transactions."""
    return (
        sources["wallet_dim"]
        .filter("currentflag")
        .selectExpr(
            "walletid AS walletdetailsid",
            "id AS wallet_key",
            "walletnumber",
            "profileid",
            "partnerid",
        )
    )


def employment_periods(sources: Sources) -> DataFrame:
    """Return employment periods, with the mobile number as the ``walletnumber`` join key."""
    return sources["employee_dim"].selectExpr(
        "employee_mobile AS walletnumber",
        "id AS employee_key",
        "clientid AS employer",
        "employee_createdat_local AS employed_from",
        "employee_deletedat_local AS employed_to",
    )
