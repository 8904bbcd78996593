"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Identical fingerprints are deduplicated first. Two that differ in ``d`` bits must match on at least
one of any ``d + 1`` disjoint bit masks, so each is assigned to that many buckets, and each shard of
buckets is searched with a Gray-order index. Buckets too large for a shard are split recursively by
the same rule, so no matching pair is missed.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, expr, lit

from ledgermart.llm.batches import map_shards
from ledgermart.llm.columns import (
    document_key,
    join_document_results,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from ledgermart.llm.components import union_components, with_component_ids
from ledgermart.llm.gray_index import GrayIndex
from ledgermart.operators.joins import lookup
from ledgermart.storage.scratch import checkpoint, checkpointed

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    shard_rows: int = 200_000,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the minimum ID, including the row's own, in the connected component formed
    by linking fingerprints within ``max_distance`` bits. Text shorter than a shingle forms a single
    shingle. Null text or text with no words has fingerprint zero, which is matched normally.
    Duplicate rows are preserved. Rows with a null ID are linked too, but ``component_id`` is null
    only if the component has no other ID. Empty input yields empty output.

    Args:
        docs: rows with ``doc_id`` and ``text``. Other columns are ignored.
        shard_rows: approximate fingerprints per index. Bounds memory without affecting the result.
    """
    labelled = _label_components(docs, shingle_words, max_distance, shard_rows)
    return labelled.selectExpr("key.doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    shard_rows: int = 200_000,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum ID, per ``simhash_groups`` component.

    Ties on ID are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    labelled = _label_components(docs, shingle_words, max_distance, shard_rows)
    min_key = expr(
        "min_by(struct(key, count), struct(isnull(key.doc_id), key)) AS first"
    )
    canonical_keys = (
        labelled.groupBy("component", "key").count().groupBy("component").agg(min_key)
    )
    canonical_keys = checkpoint(canonical_keys.select("first.*"))
    rows = pack_rows(docs, key=document_key())
    deduplicated = join_document_results(
        rows, canonical_keys.filter("count = 1"), "left_semi"
    )
    if not (duplicate_keys := canonical_keys.filter("count > 1")).isEmpty():
        duplicate_rows = join_document_results(
            rows, checkpoint(duplicate_keys), "left_semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["key"]))
    return unpack_rows(deduplicated)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bitwise strict majority of ASCII-lowercased shingles' XXH64 hashes."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_compute_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text.cast("binary"))


def _compute_simhash(text: bytes | None, shingle_words: int) -> bytes:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


@checkpointed
def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0 or shard_rows < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and shard_rows >= 2 ** max_distance >= 1"
        )
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    fingerprints = checkpoint(docs.select(document_key().alias("key"), node))
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("least_id"))
    )
    forest_edges = map_shards(
        _assign_buckets(nodes, max_distance + 1, shard_rows).withColumn(
            "weight", lit(1)
        ),
        partial(_build_spanning_forest, max_distance=max_distance),
        "src long, dst long",
        shard_rows,
    )
    labels = checkpoint(with_component_ids(nodes, forest_edges).drop("least_id"))
    return lookup(fingerprints, labels, ["node"], few_per_key=True)


def _assign_buckets(nodes: DataFrame, num_masks: int, shard_rows: int) -> DataFrame:
    """Return a row per ``node`` and bucket (``group``), with at most ``shard_rows`` per bucket."""
    initial_masks = [
        lit(_strided_bit_mask(offset, num_masks)).cast("long")
        for offset in range(num_masks)
    ]
    pending = _split_buckets(
        nodes.withColumns({"group": lit(0), "masks": array(*initial_masks)})
    )
    assigned = pending.limit(0)
    while True:
        oversized_buckets = checkpoint(
            pending.groupBy("group")
            .agg(
                count("*").alias("rows"),
                expr("bit_and(node) ^ bit_or(node) AS varying"),
            )
            .filter(col("rows") > shard_rows)
            .select("group", _split_bits("varying", num_masks).alias("masks"))
        )
        if oversized_buckets.isEmpty():
            return assigned.union(pending)
        with_masks = lookup(pending, oversized_buckets, ["group"], few_per_key=True)
        assigned = assigned.union(
            with_masks.filter("masks IS NULL").select("node", "group")
        )
        pending = checkpoint(_split_buckets(with_masks))


def _split_buckets(nodes: DataFrame) -> DataFrame:
    exploded = nodes.select("node", "group", explode("masks").alias("mask"))
    return exploded.selectExpr("node", "xxhash64(group, mask, node & mask) AS group")


def _strided_bit_mask(offset: int, stride: int) -> int:
    unsigned = sum(1 << bit for bit in range(offset, 64, stride))
    return unsigned - (unsigned >> 63 << 64)


def _split_bits(bits_col: str, num_masks: int) -> Column:
    """Distribute the set bits of ``bits_col`` round-robin across ``num_masks`` masks."""
    set_bits = f"filter(sequence(0, 63), place -> getbit({bits_col}, place) = 1)"
    mask_bits = f"filter({set_bits}, (place, no) -> no % {num_masks} = part)"
    mask = f"aggregate({mask_bits}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return expr(f"transform(sequence(0, {num_masks - 1}), part -> {mask})")


def _build_spanning_forest(shard: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the shard's matches, with fewer edges than the shard has rows."""
    nodes = shard["node"].to_numpy()
    roots = np.arange(len(nodes))
    index = GrayIndex(nodes.view(np.uint64), shard["group"].to_numpy())
    for left, right in index.close_pairs(max_distance):
        union_components(roots, left, right)
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )
