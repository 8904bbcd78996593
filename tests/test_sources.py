import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from ledgermart.cli import main
from ledgermart.history.transactions import txn_latest_version
from ledgermart.operators.constraints import SchemaDriftError
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.plain_sql import plain_sql
from ledgermart.plans.charges import revenue_bank_payment
from ledgermart.plans.fact import transaction_fact
from ledgermart.sources.catalog import SourceError, Sources, open_sources
from ledgermart.sources.declarations import (
    BANK_PAYMENT_TXNS,
    BANK_PAYMENTS,
    DIMENSIONS,
    DISBURSEMENT_TXNS,
    OPERATIONAL,
    TIME_DIM,
)
from ledgermart.sources.extracts import (
    MALFORMED_LINE,
    ingest_extract,
    read_extract,
    write_extract,
)
from ledgermart.sources.sync import merge_sync_batch
from ledgermart.storage.scratch import short_lived_checkpoints
from ledgermart.storage.table import VersionedTable
from tests.comparison import assert_matches_fact, assert_matches_sql, assert_same_frames
from tests.made_up import txn, write_sources


def test_undeclared_or_missing_sources_raise(spark, generated, tmp_path):
    sources = open_sources(spark, generated)
    with pytest.raises(SourceError, match="not a declared source"):
        sources.resolve(DIMENSIONS, "orders")
    with pytest.raises(SourceError, match="source group"):
        sources.resolve(OPERATIONAL, "txn_dim")
    with pytest.raises(SourceError, match="can't be opened"):
        open_sources(spark, str(tmp_path)).validate()


def test_validate_allows_extra_columns_but_rejects_missing_or_retyped_columns(
    spark, tmp_path
):
    sources = open_sources(spark, write_sources(tmp_path))
    path = tmp_path / "time_dim.parquet"
    time_dim = pq.read_table(path)
    pq.write_table(time_dim.append_column("extra", time_dim["hour_no"]), path)
    sources.validate()
    pq.write_table(
        time_dim.drop_columns("full_time").set_column(1, "hour_no", time_dim[0]), path
    )
    with pytest.raises(
        SchemaDriftError, match="full_time.*hour_no: expected int, found bigint"
    ):
        sources.validate()


def test_jobs_fail_on_missing_column_instead_of_reading_nulls(spark, tmp_path):
    folder = write_sources(tmp_path, txn_dim=[txn("t")])
    path = tmp_path / "bank_payment_txns.parquet"
    pq.write_table(pq.read_table(path).drop_columns("platformfees"), path)
    with pytest.raises(SchemaDriftError, match="platformfees"):
        revenue_bank_payment(spark, folder)
    with pytest.raises(SchemaDriftError, match="platformfees"):
        main(["run", "revenue_bank_payment", "--source", folder])
    open_sources(spark, folder)["txn_dim"].write.parquet(f"{folder}/feed")
    with pytest.raises(StreamingQueryException, match="platformfees"):
        main(
            [
                "stream",
                "--source",
                folder,
                "--feed",
                f"{folder}/feed",
                "--warehouse",
                folder,
            ]
        )


def test_validate_checks_overridden_tables(spark, generated):
    sources = open_sources(spark, generated)
    with pytest.raises(SchemaDriftError, match="hour_no"):
        sources.replacing(time_dim=sources["time_dim"].drop("hour_no")).validate()


def test_reads_sources_from_catalog_tables(spark, generated):
    spark.sql("CREATE DATABASE dims")
    open_sources(spark, generated)["txn_dim"].write.format("orc").saveAsTable(
        "dims.txn_dim"
    )
    latest_df = txn_latest_version(
        spark, Sources.in_catalog(spark, {DIMENSIONS: "dims"})
    )
    assert_matches_sql(latest_df, generated, plain_sql("txn_latest_version"))


def test_table_of_unknown_size_is_copied_once_and_survives_checkpoint_cleanup(spark):
    rows = [(1, "00:00:00", 0)]
    spark.createDataFrame(rows, TIME_DIM.ddl).createGlobalTempView("time_dim")
    assert not fits_broadcast(
        Sources.in_catalog(spark, {DIMENSIONS: "global_temp"})["time_dim"]
    )
    sources = Sources.in_catalog(spark, {DIMENSIONS: "global_temp"}, copy_remote=True)
    with short_lived_checkpoints():
        assert fits_broadcast(sources["time_dim"])
    assert sources["time_dim"].collect() == rows


def test_reads_sources_with_datasource_v2(spark, generated, configure):
    configure({"spark.sql.sources.useV1SourceList": ""})
    assert_matches_fact(transaction_fact(open_sources(spark, generated)), generated)


def test_extract_round_trip_is_lossless(spark, tmp_path):
    # Synthetic data: strings that delimited formats tend to corrupt.
    texts = [None, "", " ", " a ", "a,b", '"', '""', "a\nb\r\n"]
    texts += ["\\", r"\n", r"\N", r"\\N", "#", "経"]
    amounts = [None, math.nan, -math.inf, 0.1 + 0.2, 1e-300]
    payouts = [
        {
            "disbursementtxnid": i,
            "wallettransactionreference": text,
            "amount": amounts[i % len(amounts)],
            "loaddate": datetime(2024, 3, 10, 2, 30, 0, i) if i else None,
        }
        for i, text in enumerate(texts)
    ]
    sources = open_sources(spark, write_sources(tmp_path, disbursement_txns=payouts))
    source_df = sources["disbursement_txns"]
    write_extract(source_df, DISBURSEMENT_TXNS, f"{tmp_path}/extract")
    extract_df = read_extract(spark, DISBURSEMENT_TXNS, f"{tmp_path}/extract")
    assert_same_frames(extract_df.drop(MALFORMED_LINE), source_df)


def test_ingest_casts_valid_rows_and_quarantines_invalid_rows(spark, odd, tmp_path):
    source_df = open_sources(spark, odd)["disbursement_txns"]
    table = DISBURSEMENT_TXNS
    write_extract(source_df, table, f"{tmp_path}/in")
    valid_df = ingest_extract(
        spark, table, f"{tmp_path}/in", f"{tmp_path}/good", f"{tmp_path}/bad"
    )
    assert_matches_sql(valid_df, odd, plain_sql("readable_payouts"))
    quarantined_df = VersionedTable(spark, f"{tmp_path}/bad", table.first_column).read()
    assert valid_df.count() + quarantined_df.count() == source_df.count()
    assert quarantined_df.drop(MALFORMED_LINE).exceptAll(source_df).isEmpty()


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic data: one valid line, one truncated line and one with an invalid timestamp.
    malformed = ["b2,1", r"b3,1,1,\N,noon"]
    lines = [
        ",".join(BANK_PAYMENTS.columns),
        r"b1,1.5,\N,\N,2024-01-01 10:00:00",
        *malformed,
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    paths = [f"{tmp_path}/{name}" for name in ("in.csv", "good", "bad")]
    valid_df = ingest_extract(spark, BANK_PAYMENTS, *paths)
    assert valid_df.collect() == [("b1", 1.5, None, None, datetime(2024, 1, 1, 10))]
    quarantined_rows = VersionedTable(spark, paths[2], "bankpaymentid").read().collect()
    assert sorted(row[MALFORMED_LINE] for row in quarantined_rows) == malformed


def test_sync_batch_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    attempts_df = open_sources(spark, odd)["bank_payment_txns"]
    for bucket in (2, 0, 1, 0):
        batch_df = attempts_df.filter(pmod(F.hash("loaddate"), lit(3)) == bucket)
        current_df = merge_sync_batch(spark, BANK_PAYMENT_TXNS, batch_df, str(tmp_path))
    assert_matches_sql(current_df, odd, plain_sql("current_bank_attempts"))
