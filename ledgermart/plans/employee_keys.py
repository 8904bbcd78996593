"""Match each transaction to the wallet holder's employment periods as of its creation time.

Only periods with an end date are matched; open-ended periods never match a transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import drop_matching, semi_join, lookup
from ledgermart.operators.periods import join_instants_to_periods
from ledgermart.operators.sizing import fits_broadcast, is_tiny
from ledgermart.sources.catalog import Sources
from ledgermart.sources.parties import current_wallets, employment_periods
from ledgermart.sources.transactions import CREATED
from ledgermart.storage.scratch import checkpoint

# Up to this many periods per wallet number, checking each is cheaper than sorting the transactions.
_HOT_NUMBER_THRESHOLD = 256
# Past days that get their own bucket in a live plan. Earlier days share one bucket, and future
# days share another.
_DISTINCT_DAYS = 3660
_IN_PERIOD = f"{CREATED} BETWEEN employed_from AND employed_to"


def wallets_with_employment(sources: Sources) -> DataFrame:
    """Return current wallets, adding the hot-number flag ``with_employee_key`` needs when live."""
    wallets = current_wallets(sources)
    if sources.live:
        return wallets.join(
            _find_hot_numbers(_valid_periods(sources)), "walletnumber", "left"
        )
    return wallets


def with_employee_key(
    df: DataFrame, sources: Sources, hot_wallets: HotKeys
) -> DataFrame:
    """Add ``employee_key`` to the transactions in ``df``.

    ``df`` must be the ``hot_wallets.rows`` transactions joined to ``wallets_with_employment``.
    A wallet number is *hot* if it has a large number of periods, e.g. a placeholder number.
    """
    txns = hot_wallets.rows
    periods = _valid_periods(sources)
    hot_numbers = _find_hot_numbers(periods)
    if sources.live:
        return _join_periods_by_day(
            df, periods.join(hot_numbers, "walletnumber", "left")
        )
    if is_tiny(periods) or hot_numbers.isEmpty():
        return _join_periods_by_wallet(df, periods, sources, hot_wallets)

    hot_numbers = checkpoint(hot_numbers)
    non_hot_periods = drop_matching(periods, hot_numbers, ["walletnumber"])
    df = _join_periods_by_wallet(df, non_hot_periods, sources, hot_wallets)
    hot_keys = HotKeys(txns, ["walletdetailsid", CREATED])
    matches = _match_hot_numbers(txns, periods, hot_numbers, sources)
    df = lookup(
        df,
        matches,
        hot_keys.keys,
        where="walletnumber = mobile",
        identity=["txn_key"],
        hot=hot_keys,
    )
    return df.withColumn("employee_key", coalesce("employee_key", "matched_key"))


def _valid_periods(sources: Sources) -> DataFrame:
    return (
        employment_periods(sources)
        .filter("employed_from <= employed_to")
        .drop("employer")
    )


def _find_hot_numbers(periods: DataFrame) -> DataFrame:
    is_hot = expr(f"count(walletnumber) > {_HOT_NUMBER_THRESHOLD} AS is_crowded")
    return periods.groupBy("walletnumber").agg(is_hot).filter("is_crowded")


def _join_periods_by_day(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join on wallet number, plus a day bucket for hot numbers. Requires no materialization."""

    def day_bucket(ts_col: str) -> str:
        day_offset = f"datediff(date({ts_col}), current_date())"
        return f"if(is_crowded, least(greatest({day_offset}, -{_DISTINCT_DAYS}), 1), 0)"

    buckets = f"explode(sequence({day_bucket('employed_from')}, {day_bucket('employed_to')})) AS period_slot"
    bucketed_periods = periods.selectExpr(
        "* EXCEPT (is_crowded, walletnumber)", "walletnumber AS mobile", buckets
    )
    same_bucket = f"walletnumber = mobile AND {day_bucket(CREATED)} = period_slot"
    return df.join(bucketed_periods, expr(f"{same_bucket} AND {_IN_PERIOD}"), "left")


def _join_periods_by_wallet(
    df: DataFrame, periods: DataFrame, sources: Sources, hot_wallets: HotKeys
) -> DataFrame:
    if fits_broadcast(periods):
        return lookup(df, periods, ["walletnumber"], where=_IN_PERIOD)

    # Pre-join periods to wallets on the small side and match on (wallet_key, time) ranges.
    # That leaves the wallet id as the only join key, so this reuses the wallet lookup's shuffle.
    wallets = current_wallets(sources)
    wallet_periods = lookup(
        wallets, periods, ["walletnumber"], required=True, identity=["wallet_key"]
    )
    ranges = sources.stage(
        wallet_periods.selectExpr(
            "walletdetailsid",
            "employee_key",
            "struct(wallet_key, employed_from AS time) AS period_start",
            "struct(wallet_key, employed_to AS time) AS period_end",
        )
    )
    in_range = (
        f"struct(wallet_key, {CREATED} AS time) BETWEEN period_start AND period_end"
    )
    return lookup(
        df,
        ranges,
        ["walletdetailsid"],
        where=in_range,
        identity=["txn_key"],
        hot=hot_wallets,
    )


def _match_hot_numbers(
    txns: DataFrame, periods: DataFrame, hot_numbers: DataFrame, sources: Sources
) -> DataFrame:
    """Range-join creation times to periods for hot wallet numbers, without comparing every pair."""
    wallets = semi_join(current_wallets(sources), hot_numbers, ["walletnumber"])
    wallet_numbers = checkpoint(
        wallets.select("walletdetailsid", "walletnumber").distinct()
    )
    hot_txns = lookup(
        txns, wallet_numbers, ["walletdetailsid"], required=True, identity=["id"]
    )
    matches = join_instants_to_periods(
        hot_txns.select(*wallet_numbers.columns, CREATED).distinct(),
        semi_join(periods, hot_numbers, ["walletnumber"]),
        ["walletnumber"],
        CREATED,
        "employed_from",
        "employed_to",
    )
    return checkpoint(
        matches.selectExpr(
            "walletdetailsid",
            CREATED,
            "walletnumber AS mobile",
            "employee_key AS matched_key",
        )
    )
