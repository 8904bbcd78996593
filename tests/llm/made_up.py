"""Helpers for building small test corpora. All words, people and addresses are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "spans",
    "group",
    "size",
    "Score",
    "hash",
    "address",
    "draw",
    "a.b",
)


def _arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame whose ``schema`` is a ``TABLE_SCHEMAS`` key or a DDL string.

    Omitted trailing values are null.
    """
    return spark.createDataFrame(_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to ``folder`` as Parquet, using the schemas in ``TABLE_SCHEMAS``."""
    for name, rows in tables.items():
        pq.write_table(
            _arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add an unhashable, unsortable map column for each of ``CLASHING_COLUMNS`` and ``names``."""
    map_column = create_map(lit("extra"), lit(1))
    return df.select(
        "*", *(map_column.alias(name) for name in (*CLASHING_COLUMNS, *names))
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, matching the operators' tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ko mi ru sen ba lo é"
) -> str:
    """Generate ``num_words`` random words of one to four ``syllables`` each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_components(
    size: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node in a graph with ``size`` nodes."""
    components = [{node} for node in range(size)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return list(map(frozenset, components))


def min_id(ids: list[int | None], indices: Iterable[int]) -> int | None:
    """Return the minimum non-null id at ``indices``, or None if there is none."""
    return min((ids[i] for i in indices if ids[i] is not None), default=None)
