"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
import os
import re
from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgermart.plain_sql import plain_sql


def data_folder(name: str) -> str:
    """Return the path of a generated dataset, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``actual`` equals the result of ``sql``, ignoring column and row order."""
    columns, expected = run_sql(folder, sql)
    assert sorted(actual.columns) == sorted(columns)
    assert_same_rows(actual.select(*columns).collect(), expected)


def assert_matches_fact(actual: DataFrame, folder: str, **overrides: str) -> None:
    """Assert that ``actual`` matches the reference fact table, with valid ids and any loaddate."""
    rows = actual.collect()
    assert len({row.id for row in rows if re.fullmatch("[0-9a-f]{32}", row.id)}) == len(
        rows
    )
    sql = f"SELECT * EXCLUDE (id, loaddate) FROM ({plain_sql('transaction_fact', **overrides)})"
    columns, expected = run_sql(folder, sql)
    assert sorted(actual.columns) == sorted(["id", "loaddate", *columns])
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring order."""
    assert sorted(actual.dtypes) == sorted(expected.dtypes)
    assert_same_rows(actual.collect(), expected.select(*actual.columns).collect())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert multiset equality, with a floating-point tolerance to allow for summation order."""
    actual_counts = Counter(map(_normalize_nans, actual))
    expected_counts = Counter(map(_normalize_nans, expected))
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    message = (
        f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    )
    assert len(extra) == len(missing), message
    assert all(all(map(_is_close, *pair)) for pair in zip(extra, missing)), message


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def _normalize_nans(row: tuple) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11)
    return ours == theirs
