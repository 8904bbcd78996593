import pytest

from ledgermart.cli import main
from ledgermart.jobs import JOBS
from ledgermart.loading.run_log import RunLog
from ledgermart.loading.target import FactTable
from ledgermart.plain_sql import plain_sql
from ledgermart.sources.catalog import open_sources
from ledgermart.storage.table import VersionedTable
from tests.comparison import assert_matches_fact, assert_matches_sql


def test_load_restate_compact_and_run_end_to_end(spark, generated, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    path_args = ["--source", generated, *warehouse_args]
    main(["load", *path_args, "--clock", "2025-02-01"])
    main(["load", *path_args, "--clock", "2025-02-02"])
    main(
        [
            "restate",
            *path_args,
            "--details-since",
            "2024-12-01",
            "--view",
            "loaded_fact",
        ]
    )
    runs = RunLog(spark, f"{tmp_path}/runs").read().orderBy("run_no").collect()
    assert [run.mode for run in runs] == ["create", "incremental"]
    assert_matches_fact(spark.table("loaded_fact"), generated)

    main(["compact", *warehouse_args, "--most-segments", "1", "--kept-versions", "1"])
    assert capsys.readouterr().out.startswith(f"{tmp_path}/fact/data/")
    main(
        [
            "run",
            "top_wallets_by_profit",
            *path_args,
            "--set",
            "top=3",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    expected_sql = f"FROM ({plain_sql('top_wallets_by_profit')}) WHERE wallet_rank <= 3"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/top"), generated, expected_sql)


def test_stream_and_watch_process_feed_backlog(spark, generated, tmp_path):
    feed_path = f"{tmp_path}/feed"
    open_sources(spark, generated)["txn_dim"].write.parquet(feed_path)
    main(
        [
            "stream",
            "--source",
            generated,
            "--feed",
            feed_path,
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert_matches_fact(FactTable(spark, f"{tmp_path}/fact").read(), generated)
    main(
        ["watch", "latest_status", "--feeds", feed_path, "--output", f"{tmp_path}/live"]
    )
    status_df = VersionedTable(
        spark, f"{tmp_path}/live/latest_status", "txndetailsid"
    ).read()
    assert_matches_sql(status_df, generated, plain_sql("latest_status"))


def test_land_ingests_sync_into_current_table(spark, odd, tmp_path):
    sync_path = f"{odd}/bank_payment_txns.parquet"
    main(["land", "bank_payment_txns", "--sync", sync_path, "--output", str(tmp_path)])
    current_df = VersionedTable(spark, f"{tmp_path}/current", "banktxnid").read()
    assert_matches_sql(current_df, odd, plain_sql("current_bank_attempts"))


def test_strict_fees_fails_load_before_writing_fact(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="fee values are unreadable"):
        main(["load", "--source", odd, "--warehouse", str(tmp_path), "--strict-fees"])
    assert not FactTable(spark, f"{tmp_path}/fact").exists()


def test_invalid_usage_exits_with_error_message(spark, generated, tmp_path):
    with pytest.raises(SystemExit, match="give --warehouse"):
        main(["run", "daily_profit_by_type", "--source", generated])
    with pytest.raises(SystemExit, match="no parameter size"):
        main(["run", "audit_sample", "--source", generated, "--set", "size=3"])
    with pytest.raises(SystemExit, match="run load first"):
        main(
            [
                "restate",
                "--source",
                generated,
                "--warehouse",
                str(tmp_path),
                "--month",
                "2024-06",
            ]
        )


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _description in listed_jobs] == list(JOBS)
