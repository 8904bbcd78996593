"""Check that every job with a ``.sql`` file returns the same results as that reference query."""

import inspect
from pathlib import Path

import pytest

import ledgermart
from ledgermart.jobs import JOBS
from ledgermart.plain_sql import plain_sql
from tests.comparison import assert_matches_sql, run_sql
from tests.made_up import write_sources

SQL_FILES = {path.stem for path in Path(ledgermart.__file__).parent.rglob("*.sql")}
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_generated_data(spark, generated, name):
    assert_matches_sql(JOBS[name](spark, generated), generated, plain_sql(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, odd, odd_fact, as_if_huge, name
):
    job = JOBS[name]
    job_kwargs = (
        {"fact": odd_fact} if "fact" in inspect.signature(job).parameters else {}
    )
    assert run_sql(odd, plain_sql(name))[
        1
    ], "the odd tables should give this job something to do"
    assert_matches_sql(job(spark, odd, **job_kwargs), odd, plain_sql(name))


@pytest.mark.parametrize(
    "name, rows",
    [
        ("source_catalog_load", 12),
        ("source_reference_check", 6),
        ("fact_foreign_key_check", 22),
        ("fact_relationship_check", 7),
        ("partner_profile_rollup", 1),
    ],
)
def test_job_returns_fixed_rows_for_empty_sources(spark, tmp_path, name, rows):
    empty_source_dir = write_sources(tmp_path)
    assert len(run_sql(empty_source_dir, plain_sql(name))[1]) == rows
    assert_matches_sql(
        JOBS[name](spark, empty_source_dir), empty_source_dir, plain_sql(name)
    )
