"""Helpers for processing Arrow batches with NumPy on executors, in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgermart.operators.sizing import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        raw_offsets = token_lists.offsets.to_numpy()
        offsets = raw_offsets - np.searchsorted(np.flatnonzero(~is_word), raw_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes of text, without splitting a text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_chunks(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``size`` bytes in the ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], size)
    )


def map_shards(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int,
) -> DataFrame:
    """Apply ``work`` to shards of complete groups with a total weight of about ``size``.

    ``rows`` must have integer ``group`` and ``weight`` columns. A shard can exceed ``size`` by up
    to the weight of its last group, so the caller must split oversized groups first.
    """

    def process_partition(batches: Batches) -> Batches:
        return map(work, _iter_shards(batches, size))

    partitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "group"
    )
    return partitioned_df.sortWithinPartitions("group").mapInArrow(
        process_partition, schema
    )


def _iter_shards(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            cutoff := np.searchsorted(np.cumsum(buffer["weight"].to_numpy()), size)
        ) < len(buffer):
            groups = buffer["group"].to_numpy()
            end = np.searchsorted(groups, groups[cutoff], side="right")
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def sum_over_partitions(
    rows: DataFrame, work: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Apply ``work`` to each partition and sum the results with a tree aggregation.

    ``work`` must return a fixed-length 1-D array. Empty input gives an array with a single zero.
    """
    partials_df = _map_partitions_to_arrays(rows, work)
    fan_in = math.ceil(math.cbrt(get_shuffle_partitions(rows.sparkSession)))
    # Shuffle before each level so that no task needs two Python workers at once.
    for num_tasks in (fan_in**2, fan_in):
        partials_df = _map_partitions_to_arrays(
            partials_df.repartition(num_tasks), _sum_arrays
        )
    return _sum_arrays(partials_df.toArrow().to_batches())


def _map_partitions_to_arrays(
    rows: DataFrame, work: Callable[[Batches], np.ndarray]
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield pa.record_batch({"values": [work(batches).astype(np.float64).tobytes()]})

    return rows.mapInArrow(process_partition, "values binary")


def _sum_arrays(batches: Batches) -> np.ndarray:
    arrays = (
        np.frombuffer(values.as_py()) for batch in batches for values in batch["values"]
    )
    return sum(arrays, np.zeros(1))
