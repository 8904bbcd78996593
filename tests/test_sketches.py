"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgermart.plain_sql import plain_sql
from ledgermart.sketches.active_wallets import approx_active_wallets
from ledgermart.sketches.distributions import (
    approx_amount_quantiles,
    approx_heavy_wallets,
)
from tests.comparison import data_folder, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, odd):
    return odd if request.param == "odd" else data_folder(request.param)


def query_by_group(folder, key, value_col, predicate):
    values_by_group = defaultdict(list)
    sql = (
        f"SELECT {key}, {value_col} FROM ({plain_sql('finite_txns')}) WHERE {predicate}"
    )
    for group, value in run_sql(folder, f"{sql} AND {value_col} IS NOT NULL")[1]:
        values_by_group[group].append(value)
    return dict(values_by_group)


def test_active_wallets(spark, folder):
    wallets_by_day = query_by_group(
        folder, "created::DATE", "walletdetailsid", "billable AND created IS NOT NULL"
    )
    estimates = approx_active_wallets(spark, folder).collect()
    assert sorted(row.active_date for row in estimates) == sorted(wallets_by_day)
    for row in estimates:
        assert row.txn_rows == len(wallets_by_day[row.active_date])
        for window_days, estimate in ((1, row.wallets_1d), (30, row.wallets_30d)):
            daily_wallets = (
                wallets_by_day.get(row.active_date - timedelta(lag), [])
                for lag in range(window_days)
            )
            exact_count = len(set().union(*daily_wallets))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_amount_quantiles(spark, folder):
    groups = query_by_group(
        folder, "(txntype, month_start)", "amount", "billable AND created IS NOT NULL"
    )
    estimates = approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row.txntype, row.month_start]
        assert row.txn_rows == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts and math.isfinite(estimate)
            assert (
                sum(x < estimate for x in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(x <= estimate for x in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_heavy_hitter_wallets(spark, folder):
    heavy_hitters = {
        row[:2]: row for row in approx_heavy_wallets(spark, folder).collect()
    }
    for txn_type, wallet_ids in query_by_group(
        folder, "txntype", "walletdetailsid", "txntype IS NOT NULL"
    ).items():
        for wallet, count in Counter(wallet_ids).items():
            if row := heavy_hitters.pop((txn_type, wallet), None):
                assert row.type_rows == len(wallet_ids) and count >= 0.005 * len(
                    wallet_ids
                )
                assert abs(row.estimated_rows - count) <= 0.005 * len(wallet_ids)
            else:
                assert count < 0.01 * len(wallet_ids)
    assert not heavy_hitters
