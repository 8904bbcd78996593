"""Helpers for tests with manually computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgermart.sources.transactions import COMMITTED, CREATED, MODIFIED
from tests.comparison import assert_same_rows

# Default creation time of ``made_up.txn`` (a Saturday).
BASE_TIME = datetime(2024, 6, 15, 10, 30)
JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def time_columns(**timestamps: datetime | None) -> dict:
    """Return the ``created``, ``modified`` and ``committed`` timestamps keyed by column name."""
    columns = {"created": CREATED, "modified": MODIFIED, "committed": COMMITTED}
    return {columns[name]: timestamp for name, timestamp in timestamps.items()}


def created_after(offset: timedelta) -> dict:
    """Return a column override that sets the creation time to ``BASE_TIME + offset``."""
    return time_columns(created=BASE_TIME + offset)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build source records from tuples. Omitted trailing values are null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    """Assert that ``result`` has exactly these rows. Decimals and doubles may be plain numbers."""

    def normalize_numbers(row: tuple) -> tuple:
        return tuple(float(v) if type(v) in (Decimal, int) else v for v in row)

    assert_same_rows(
        list(map(normalize_numbers, result.collect())),
        list(map(normalize_numbers, expected)),
    )
