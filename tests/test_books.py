"""Test the journal, external batch ingestion and reporting table against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ledgermart.cli import main
from ledgermart.codes import CREATE_VCN_FEES as CARD
from ledgermart.loading.intake import take_in_batch
from ledgermart.loading.journal import ProfitJournal
from ledgermart.loading.runs import fact_full_build
from ledgermart.loading.target import FactTable
from ledgermart.sources.catalog import open_sources
from tests.by_hand import (
    DAY,
    JULY,
    JUNE,
    BASE_TIME,
    assert_rows,
    created_after,
    records,
    time_columns,
)
from tests.made_up import txn, write_sources

AUGUST = date(2024, 8, 1)
SEPTEMBER = date(2024, 9, 1)


def test_period_close_posts_adjustments_and_preserves_earlier_entries(spark, tmp_path):
    unchanged_txns = [txn("same", amount=1.0), txn("free", amount=0.0)]
    initial_txns = [
        *unchanged_txns,
        txn("raised", amount=2.0),
        txn("moved", amount=4.0),
        txn("gone", amount=8.0),
    ]
    updated_txns = [
        *unchanged_txns,
        txn("raised", amount=18.0),
        txn("moved", amount=4.0, **created_after(20 * DAY)),
        txn("undated", amount=32.0, **time_columns(created=None)),
    ]
    initial_sources = open_sources(
        spark, write_sources(tmp_path / "early", txn_dim=initial_txns)
    )
    updated_sources = open_sources(
        spark, write_sources(tmp_path / "late", txn_dim=updated_txns)
    )
    journal = ProfitJournal(spark, f"{tmp_path}/journal")
    july_close = journal.close(JULY, initial_sources)
    august_close = journal.close(AUGUST, updated_sources)
    assert set(july_close.segments) < set(august_close.segments)
    assert journal.close(AUGUST, initial_sources) is None
    assert journal.close(SEPTEMBER, updated_sources).added == []
    with pytest.raises(ValueError, match="closed up to 2024-09-01"):
        journal.close(AUGUST, updated_sources)
    assert_rows(
        journal.statement(),
        (JULY, JUNE, CARD, False, 4, 15, 0, 15),
        (AUGUST, JUNE, CARD, True, 3, 16 - 4 - 8, 0, 16 - 4 - 8),
        (AUGUST, JULY, CARD, False, 1, 4, 0, 4),
        (AUGUST, None, CARD, False, 1, 32, 0, 32),
    )


@pytest.fixture
def two_cards(spark, tmp_path):
    """Return the source directory and fact table (stored in ``tmp_path``) for two transactions."""
    source_dir = write_sources(
        tmp_path / "in", txn_dim=[txn("a", amount=1.0), txn("b", amount=2.0)]
    )
    return source_dir, fact_full_build(spark, source_dir, str(tmp_path))


def test_rejected_batch_counts_invalid_rows_once_and_commits_nothing(
    spark, tmp_path, two_cards
):
    source_dir, fact_df = two_cards
    valid_df = fact_df.filter("txn_key = 'a'")
    existing_id = fact_df.filter("txn_key = 'b'").first().id
    unknown_keys = {"wallet_key": lit("unknown"), "client_key": lit("unknown")}
    orphan_df = valid_df.withColumns({"id": lit(None).cast("string"), **unknown_keys})
    batch_df = (
        orphan_df.union(orphan_df)
        .union(valid_df)
        .union(valid_df.withColumn("id", lit(existing_id)))
    )
    report = take_in_batch(batch_df, open_sources(spark, source_dir), str(tmp_path))
    assert_rows(report, (4, 2, 2, 1, False, 2, 3))
    assert FactTable(spark, f"{tmp_path}/fact").head.version == 1


def test_ingested_batch_is_included_in_next_period_close(spark, tmp_path, two_cards):
    source_dir, fact_df = two_cards
    path_args = ["--source", source_dir, "--warehouse", str(tmp_path)]
    batch_df = fact_df.filter("txn_key = 'a'").withColumn(
        "total_profit", -col("total_profit")
    )
    batch_df.write.parquet(f"{tmp_path}/sound")
    batch_df.union(batch_df).write.parquet(f"{tmp_path}/doubled")
    with pytest.raises(SystemExit, match="'repeated_ids': 1"):
        main(["offer", *path_args, "--batch", f"{tmp_path}/doubled"])
    main(["offer", *path_args, "--batch", f"{tmp_path}/sound"])
    main(["close", *path_args, "--date", str(JULY)])
    statement = ProfitJournal(spark, f"{tmp_path}/journal").statement()
    assert_rows(statement, (JULY, JUNE, CARD, False, 2, 3, 0, 1))


def test_reporting_table_preserves_duplicates_and_rows_with_null_keys(job):
    reporting_df = job(
        "fact_reporting_table",
        txn_dim=[
            txn(
                "known",
                amount=1.0,
                walletdetailsid="w",
                clientdetails='{"clientId": "7"}',
            ),
            txn("bare", amount=2.0, **created_after(DAY)),
        ],
        wallet_dim=records("id walletid partnerid currentflag", ("w1", "w", "p", True)),
        client_dim=records(
            "id clientid clientname", ("old", "7", "Mill"), ("new", "7", "Mill")
        ),
        date_dim=records("date_id full_date", (20240615, BASE_TIME.date())),
        time_dim=records("time_id full_time", (630, "10:30:00")),
    )
    columns = "txn_key walletid partnerid clientname created_date created_time total_profit".split()
    matched_row = ("known", "w", "p", "Mill", BASE_TIME.date(), "10:30:00", 1)
    assert_rows(
        reporting_df.select(*columns),
        matched_row,
        matched_row,
        ("bare", None, None, None, None, "10:30:00", 2),
    )
