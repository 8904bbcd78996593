r"""Read, write and ingest CSV extracts of the operational tables.

An extract is CSV with a header. As in database dumps, ``\N`` is null, and ``\\``, ``\n`` and
``\r`` encode a backslash, newline and carriage return. Every record is therefore one line, so
files of any size are splittable across tasks.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull, lit, replace, split, when

from ledgermart.functions.money import parse_fee, is_unreadable_fee
from ledgermart.operators.concurrency import run_concurrently
from ledgermart.sources.declarations import SourceTable
from ledgermart.storage.scratch import checkpoint_if_large
from ledgermart.storage.table import VersionedTable

MALFORMED_LINE = "malformed_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_LINE_BREAKS = {"\n": r"\n", "\r": r"\r"}


def write_extract(df: DataFrame, table: SourceTable, folder: str) -> None:
    """Write rows of ``table`` losslessly as extract files in a new ``folder``."""
    escaped_df = _transform_string_columns(df.select(*table.columns), table, _escape)
    escaped_df.write.options(**_CSV_OPTIONS).csv(folder)


def read_extract(spark: SparkSession, table: SourceTable, folder: str) -> DataFrame:
    """Read an extract with the declared schema, capturing corrupt records in ``malformed_line``.

    The read fails if the header does not match the declared columns.
    """
    reader = spark.read.schema(f"{table.ddl}, {MALFORMED_LINE} string").options(
        **_CSV_OPTIONS, enforceSchema=False, columnNameOfCorruptRecord=MALFORMED_LINE
    )
    return _transform_string_columns(reader.csv(folder), table, _unescape)


def ingest_extract(
    spark: SparkSession,
    table: SourceTable,
    folder: str,
    typed_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load an extract into a typed table, with fees parsed as doubles, and return that table.

    Malformed lines and rows with an unparseable fee go to the quarantine table unchanged, so
    the two tables together hold every row of the extract.
    """
    raw_df = checkpoint_if_large(read_extract(spark, table, folder))
    is_invalid = reduce(
        or_, map(is_unreadable_fee, table.fee_columns), isnotnull(MALFORMED_LINE)
    )
    parsed_fees = {name: parse_fee(name) for name in table.fee_columns}
    typed_table = VersionedTable(spark, typed_path, key=table.first_column)
    quarantine_table = VersionedTable(spark, quarantine_path, key=table.first_column)
    run_concurrently(
        spark,
        lambda: quarantine_table.replace(raw_df.filter(is_invalid)),
        lambda: typed_table.replace(
            raw_df.filter(~is_invalid).withColumns(parsed_fees).drop(MALFORMED_LINE)
        ),
    )
    return typed_table.read()


def _transform_string_columns(
    df: DataFrame, table: SourceTable, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = (
        name for name, data_type in table.columns.items() if data_type == "string"
    )
    return df.withColumns({name: transform(col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": r"\\", **_LINE_BREAKS}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_line_breaks(segment: Column) -> Column:
        for char, escaped in _LINE_BREAKS.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on escaped backslashes first so that they can't start another escape sequence.
    segments = F.transform(split(text, r"\\\\"), unescape_line_breaks)
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)
