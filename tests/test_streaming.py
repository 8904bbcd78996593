"""Test streaming jobs with out-of-order input batches, restarting the job for each batch."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from ledgermart.jobs import STREAM_JOBS
from ledgermart.plain_sql import plain_sql
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.declarations import TXN_DIM
from ledgermart.streaming.fact import fact_upsert_job
from ledgermart.streaming.job import StreamJob, read_source_stream
from ledgermart.streaming.transactions import hourly_volume_job
from tests.comparison import assert_matches_fact, assert_matches_sql


def crash_before_offset_commit(job: StreamJob):
    def apply_then_crash(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise InterruptedError("crash")

    with pytest.raises(StreamingQueryException, match="InterruptedError: crash"):
        replace(job, apply=apply_then_crash).catch_up()


def run_with_replay(spark, source_dir: str, work_dir: Path, make_job, *tables):
    """Run the job on three batches, replaying the second after a crash, and return its result."""
    sources = open_sources(spark, source_dir)

    def recreate_job():
        streams = (
            read_source_stream(spark, table, f"{work_dir}/{table.name}")
            for table in tables
        )
        return make_job(*streams, f"{work_dir}/job")

    for bucket in range(3):
        for table in tables:
            batch_df = sources[table.name].filter(
                expr("pmod(hash(loaddate), 3)") == bucket
            )
            batch_df.write.mode("append").parquet(f"{work_dir}/{table.name}")
        if bucket == 1:
            crash_before_offset_commit(recreate_job())
        result_df = recreate_job().catch_up()
    return result_df


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streaming_result_matches_batch_result(spark, odd, tmp_path, name):
    make_job, tables = STREAM_JOBS[name]
    assert_matches_sql(
        run_with_replay(spark, odd, tmp_path, make_job, *tables), odd, plain_sql(name)
    )


def test_streaming_fact_matches_full_build(spark, odd, tmp_path):
    get_sources = partial(open_sources, spark, odd)
    make_job = partial(
        fact_upsert_job, sources=get_sources, clock=lambda: DEFAULT_CLOCK
    )
    assert_matches_fact(run_with_replay(spark, odd, tmp_path, make_job, TXN_DIM), odd)


def test_streaming_fact_rejects_orphan_foreign_key(spark, odd, tmp_path):
    sources = open_sources(spark, odd)
    sources["txn_dim"].write.parquet(f"{tmp_path}/feed")
    # The timestamp suffix changes the wallet keys between building and validating a batch.
    rekeyed_df = sources["wallet_dim"].withColumn(
        "id", expr("id || current_timestamp()")
    )
    stream_df = read_source_stream(spark, TXN_DIM, f"{tmp_path}/feed")
    job_dir = f"{tmp_path}/job"
    get_sources = partial(sources.replacing, wallet_dim=rekeyed_df)
    job = fact_upsert_job(stream_df, job_dir, get_sources, lambda: DEFAULT_CLOCK)
    with pytest.raises(StreamingQueryException, match="wallet_dim lacks"):
        job.catch_up()
    job.result.refresh()
    assert not job.result.exists()


def test_small_state_uses_few_partitions_in_isolated_session(
    spark, odd, tmp_path, monkeypatch
):
    open_sources(spark, odd)["txn_dim"].write.parquet(f"{tmp_path}/feed")
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    hourly_volume_job(
        read_source_stream(spark, TXN_DIM, f"{tmp_path}/feed"), str(tmp_path)
    ).catch_up()
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 4
