"""Check models against simple baselines on held-out data, and on edge-case or missing input."""

import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, expr

from ledgermart import codes
from ledgermart.models.anomalies import txn_anomaly_scores
from ledgermart.models.churn import wallet_churn_model
from ledgermart.models.failures import score_failures, txn_failure_model
from ledgermart.models.forecast import daily_volume_forecast
from ledgermart.models.segments import USAGE_SHARES, wallet_segments
from ledgermart.plain_sql import plain_sql
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.transactions import CREATED, is_billable
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    data_folder,
    run_sql,
)
from tests.made_up import txn, write_sources

BILLABLE_TXNS_SQL = f"(FROM ({plain_sql('finite_txns')}) WHERE billable)"


@pytest.fixture(scope="module")
def year():
    return data_folder("sf0.1")


def columns(df, *names):
    return [np.array(values) for values in zip(*df.select(*names).collect())]


def area_under_roc(scores, labels):
    negative_scores = np.sort(scores[~labels])
    below, at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return np.mean(below + at_or_below) / 2 / len(negative_scores)


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_failure_model_meets_historical_rate_baseline_and_can_be_reloaded(
    spark, year, tmp_path
):
    scored_df = txn_failure_model(spark, year, f"{tmp_path}/model")
    _, baseline = run_sql(
        year,
        f"""SELECT id, failed,
                   coalesce(avg(past) OVER (PARTITION BY txntype, transactiondomain), overall),
                   overall
            FROM (SELECT *, transactionstatus = '{codes.FAILED}' AS failed,
                         if({CREATED} < '2024-10-01', failed::INT, NULL) AS past,
                         avg(past) OVER () AS overall
                  FROM txn_dim WHERE transactionstatus IN ('{codes.FAILED}', '{codes.POSTED}'))
            QUALIFY {CREATED} >= '2024-10-01' ORDER BY id""",
    )
    keys, failed, route_rates, overall_rates = map(np.array, zip(*baseline))
    predictions = columns(scored_df.orderBy("txn_key"), *scored_df.columns)
    assert list(predictions[0]) == list(keys) and list(predictions[1]) == list(failed)
    assert (
        area_under_roc(predictions[2], failed)
        >= area_under_roc(route_rates, failed) - 0.01
    )
    assert log_loss(predictions[2], failed) <= log_loss(overall_rates, failed)

    txns_df = open_sources(spark, year)["txn_dim"].filter(col("id") == str(keys[0]))
    rescored_df = score_failures(txns_df, PipelineModel.load(f"{tmp_path}/model"))
    assert rescored_df.first().failure_probability == predictions[2][0]


def test_churn_model_is_calibrated_and_meets_activity_baseline(spark, year):
    scored_df = wallet_churn_model(spark, year)
    expected_sql = f"""
        SELECT walletdetailsid AS walletid, count(*) FILTER (created < '2024-11-01') AS recent_rows,
               recent_rows = count(*) AS churned
        FROM {BILLABLE_TXNS_SQL}
        WHERE walletid IS NOT NULL AND created >= '2024-08-03' AND created < '2024-12-31'
        GROUP BY walletid HAVING recent_rows > 0"""
    assert_matches_sql(scored_df.drop("churn_probability"), year, expected_sql)
    recent_counts, churned, probabilities = columns(
        scored_df, "recent_rows", "churned", "churn_probability"
    )
    assert (
        area_under_roc(probabilities, churned)
        >= area_under_roc(-recent_counts, churned) - 0.02
    )
    assert abs(probabilities.mean() - churned.mean()) <= 0.1


def test_models_have_no_data_leakage_after_cutoff(spark, odd):
    sources = open_sources(spark, odd)
    flip_expr = f"""CASE WHEN {CREATED} < '2024-11-01' THEN transactionstatus
                       WHEN transactionstatus = '{codes.POSTED}' THEN '{codes.FAILED}'
                       WHEN transactionstatus = '{codes.FAILED}' THEN '{codes.POSTED}' END"""
    flipped_df = sources["txn_dim"].withColumn("transactionstatus", expr(flip_expr))
    for model in (txn_failure_model, wallet_churn_model):
        original_scores, flipped_scores = (
            {row[0]: row[-1] for row in model(spark, source).collect()}
            for source in (sources, sources.replacing(txn_dim=flipped_df))
        )
        assert original_scores and original_scores == pytest.approx(
            flipped_scores, abs=1e-4
        )
        assert all(0 < probability < 1 for probability in original_scores.values())


@pytest.mark.parametrize("placeholder_years", [[], [1, 1900, 1970]])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, year, placeholder_years
):
    sources = open_sources(spark, year)
    timestamps_sql = ", ".join(
        f"TIMESTAMP_NTZ '{y:04}-01-01'" for y in placeholder_years
    )
    placeholder_df = (
        sources["txn_dim"].filter(is_billable()).dropDuplicates(["txntype"])
    )
    placeholder_df = placeholder_df.withColumn(
        CREATED, expr(f"explode(array({timestamps_sql}))")
    )
    sources_with_placeholders = sources.replacing(
        txn_dim=sources["txn_dim"].union(placeholder_df)
    )
    forecast_df = daily_volume_forecast(spark, sources_with_placeholders)
    actual, baseline, predicted = columns(
        forecast_df, "actual_rows", "baseline_rows", "forecast_rows"
    )
    assert np.abs(predicted - actual).sum() <= 1.1 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize("burst", [datetime(2024, 6, 12), datetime(2024, 11, 12)])
def test_forecast_captures_payday_seasonality_and_ignores_one_off_spike(
    spark, tmp_path, burst
):
    days = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(335)]
    timestamps = [day for day in days for _ in range(50 if day.day == 25 else 10)]
    timestamps += [burst] * 2_000
    txns = [
        txn(str(i), **{CREATED: timestamp}) for i, timestamp in enumerate(timestamps)
    ]
    for row in daily_volume_forecast(
        spark, write_sources(tmp_path, txn_dim=txns)
    ).collect():
        expected_count = 50 if row.forecast_date.day == 25 else 10
        assert row.forecast_rows == pytest.approx(expected_count, rel=0.4)


def test_forecast_includes_empty_days_and_does_not_train_on_holdout_month(spark, odd):
    sources = open_sources(spark, odd)
    forecast_df = daily_volume_forecast(spark, sources)
    expected_sql = f"""
        SELECT txntype, day::DATE AS forecast_date,
               count(*) FILTER (created::DATE = day) AS actual_rows,
               count(*) FILTER (isodow(created) = isodow(day) AND created >= '2024-10-06'
                                AND created < '2024-12-01') / 8 AS baseline_rows
        FROM {BILLABLE_TXNS_SQL}, range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) days (day)
        WHERE txntype IS NOT NULL
        GROUP BY txntype, day HAVING min(created) < '2024-12-01'"""
    assert_matches_sql(forecast_df.drop("forecast_rows"), odd, expected_sql)
    assert all(0 <= row.forecast_rows < math.inf for row in forecast_df.collect())
    train_sources = sources.replacing(
        txn_dim=sources["txn_dim"].filter(f"{CREATED} < '2024-12-01'")
    )
    train_only_forecast_df = daily_volume_forecast(spark, train_sources)
    assert_same_frames(
        train_only_forecast_df.drop("actual_rows"), forecast_df.drop("actual_rows")
    )


@pytest.mark.parametrize("tables", ["year", "odd"])
def test_segment_inertia_does_not_exceed_single_feature_splits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    segmented_df = wallet_segments(spark, folder)
    share_exprs = (
        f"count(*) FILTER (regexp_matches(txntype, '{'|'.join(keywords)}')) / count(*) AS {name}"
        for name, keywords in USAGE_SHARES.items()
    )
    expected_sql = f"""SELECT walletdetailsid AS walletid, {", ".join(share_exprs)} FROM {BILLABLE_TXNS_SQL}
                   WHERE walletid IS NOT NULL GROUP BY walletid HAVING count(*) >= 5"""
    assert_matches_sql(segmented_df.drop("segment"), folder, expected_sql)

    *features, labels = columns(
        segmented_df.orderBy("walletid"), *USAGE_SHARES, "segment"
    )
    points = np.column_stack(features)
    segments = [points[labels == label] for label in range(4)]
    distances = np.column_stack(
        [((points - segment.mean(0)) ** 2).sum(1) for segment in segments]
    )
    assert (
        set(labels) == {0, 1, 2, 3} and np.mean(distances.argmin(1) == labels) >= 0.97
    )

    def compute_inertia(clusters):
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    for feature in features:
        assert compute_inertia(segments) <= compute_inertia(
            np.array_split(points[feature.argsort(stable=True)], 4)
        )


def test_injected_anomalies_score_highest_and_report_main_cause(spark, tmp_path):
    noise = Random(1).uniform

    def make_top_up(key, wallet, **overrides):
        defaults = {
            "walletdetailsid": f"w{wallet}",
            "amount": (20, 20, 20, 5_000)[wallet] * noise(0.9, 1.1),
            "service_fees": 1.0,
            CREATED: datetime(2024, 5, 1, 12) + timedelta(minutes=noise(-60, 60)),
        }
        return txn(key, codes.TOP_UP, **defaults | overrides)

    txns = [make_top_up(f"usual{i}", i % 4) for i in range(800)]
    txns += [
        # This amount is an outlier for this wallet but typical for the fourth.
        make_top_up("amount", 0, amount=5_000.0),
        make_top_up("fee", 1, service_fees=40.0),
        make_top_up("timing", 2, **{CREATED: datetime(2024, 5, 2, 0, 30)}),
        txn("blank", None, amount=math.nan, **{CREATED: None}),
    ]
    scored_df = txn_anomaly_scores(spark, write_sources(tmp_path, txn_dim=txns))
    ranked = scored_df.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == len(txns) and ranked[-1].txn_key == "blank"
    assert all(row.txn_key == row.main_cause for row in ranked[:3])
    assert ranked[-1].main_cause is None
    assert ranked[2].anomaly_score > 2 * ranked[3].anomaly_score


def test_transactions_without_wallet_are_scored_against_peer_group_only(
    spark, tmp_path
):
    txns = [txn(f"known{i}", walletdetailsid="w", amount=20.0) for i in range(90)]
    txns += [txn(f"unknown{i}", amount=9_000.0) for i in range(10)]
    scored_df = txn_anomaly_scores(spark, write_sources(tmp_path, txn_dim=txns))
    assert scored_df.filter(
        "walletdetailsid IS NULL"
    ).first().amount_z == pytest.approx(3)


def test_edge_case_transactions_get_finite_anomaly_scores(spark, odd, as_if_huge):
    scored_df = txn_anomaly_scores(spark, odd).filter(
        "anomaly_score < double('Infinity')"
    )
    expected_sql = f"SELECT id AS txn_key FROM ({plain_sql('latest_txns')})"
    assert_matches_sql(scored_df.select("txn_key"), odd, expected_sql)


@pytest.mark.parametrize(
    "model",
    [txn_failure_model, wallet_churn_model, daily_volume_forecast, wallet_segments],
)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert model(spark, write_sources(tmp_path)).collect() == []
