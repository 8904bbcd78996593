"""Find near-duplicate embeddings with an exact all-pairs cosine similarity search.

Vectors are rotated onto their principal axes, sorted along the first axis and split into tiles. A
tile pair is pruned if its distance on that axis alone rules out a match. Dot products are
accumulated over the leading axes. The remaining axes contribute at most the product of the two
residual norms (Cauchy-Schwarz), so a vector is pruned once none of its pairs can reach the
threshold. The remaining candidates are verified in double precision.

Identical vectors are deduplicated before comparison, and each task emits only edge counts and a
spanning forest. The number of tile pairs is still quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    mode,
    monotonically_increasing_id,
    size,
)

from ledgermart.llm.batches import Batches, sum_over_partitions
from ledgermart.llm.components import union_components, with_component_ids
from ledgermart.operators.joins import lookup
from ledgermart.operators.ordered import RunningTotal, with_window_columns
from ledgermart.operators.sizing import get_shuffle_partitions
from ledgermart.storage.scratch import checkpoint, checkpointed

# Cumulative explained variance ratios at which the upper bound is checked.
_PRUNING_STAGES = (0.55, 0.75, 0.9)
# Bounds are computed in single precision, so relax them by far more than the rounding error.
_PRUNING_TOLERANCE = 2e-3
_BLOCK_ROWS = 512
_MAX_ROTATED_DIMENSIONS = 2048


@checkpointed
def embedding_groups(
    vectors: DataFrame, threshold: float = 0.9, *, tile_values: int = 2**21
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts the other rows with a cosine similarity of at least ``threshold``.
    ``component_id`` is the minimum ID in the connected component, and ``kept`` marks the rows with
    that ID. Null, empty and zero vectors never match, nor do vectors with null or non-finite
    values. Vectors of different lengths never match each other. Duplicate rows are all returned
    and match each other. ``component_id`` is null only if every ID in the component is null. Empty
    input gives an empty result.

    Args:
        vectors: rows with ``vec_id`` and ``embedding``. Other columns are ignored.
        tile_values: the maximum number of values per tile. Each task holds two tiles and each
            vector is shuffled once per tile, so tiles are made as large as this limit allows while
            still keeping executors busy.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    hashed_df = _with_digests(vectors)
    distinct_df = checkpoint(
        hashed_df.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )
    axes = _compute_principal_axes(distinct_df)
    edges_df = checkpoint(
        _assign_tile_pairs(distinct_df, axes, threshold, tile_values)
        .groupBy("length", "left_tile", "right_tile")
        .applyInArrow(
            lambda pair: _compare_tiles(pair, axes, threshold),
            "src long, dst long, links long",
        )
    )
    nodes_df = with_component_ids(
        distinct_df.select("node", "digest", "copies", "least_id"), edges_df
    )
    degrees_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labels_df = checkpoint(nodes_df.join(degrees_df, "node", "left"))
    return lookup(
        hashed_df.drop("vector"), labels_df, ["digest"], few_per_key=True
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and a 128-bit ``digest`` (null for zero or invalid vectors)."""
    dtype = (
        "float" if dict(vectors.dtypes).get("embedding") == "array<float>" else "double"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    digest = "struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low)"
    df = vectors.selectExpr("vec_id", f"cast(embedding AS array<{dtype}>) AS vector")
    return df.withColumn("digest", expr(f"if({is_valid}, {digest}, NULL)"))


def _compute_principal_axes(distinct_df: DataFrame) -> np.ndarray:
    """Compute the principal axes, as matrix columns, for the most common vector length.

    Vectors of other lengths are not rotated.
    """
    eligible_df = distinct_df.filter(col("length") <= _MAX_ROTATED_DIMENSIONS)
    length = eligible_df.agg(mode("length", deterministic=True)).first()[0]
    if length is None:
        return np.empty((0, 0))
    vectors_df = distinct_df.filter(col("length") == length).select("vector")
    moments = sum_over_partitions(
        vectors_df, partial(_compute_second_moments, length=length)
    )
    return np.linalg.eigh(moments.reshape(length, length)).eigenvectors[:, ::-1].copy()


def _compute_second_moments(batches: Batches, length: int) -> np.ndarray:
    moments = np.zeros((length, length))
    for batch in batches:
        matrix, squared_norms = _to_scaled_matrix(batch["vector"])
        moments += matrix.T @ (matrix / squared_norms[:, None])
    return moments.ravel()


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors to a float64 matrix and return it with its squared row norms.

    Each row is scaled by a power of two to avoid overflow.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.einsum("ij,ij->i", matrix, matrix)


def _normalize_and_rotate(
    matrix: np.ndarray, squared_norms: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    normalized = matrix / np.sqrt(squared_norms)[:, None]
    return normalized @ axes if len(axes) == matrix.shape[1] else normalized


def _leading_coordinate(vector: Column, axes: np.ndarray) -> Column:
    first_axis = axes[:, :1].copy()

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        result = np.empty(len(vectors))
        for length in np.unique(lengths):
            mask = lengths == length
            result[mask] = _normalize_and_rotate(
                *_to_scaled_matrix(vectors.filter(mask)), first_axis
            )[:, 0]
        return pa.array(result)

    return project_onto_first_axis(vector)


def _assign_tile_pairs(
    distinct_df: DataFrame, axes: np.ndarray, threshold: float, tile_values: int
) -> DataFrame:
    """Assign vectors to tiles and replicate each vector once per candidate pair of its tile."""
    ranked_df = with_window_columns(
        distinct_df.withColumn("leading", _leading_coordinate(col("vector"), axes)),
        ["length"],
        ["leading", "node"],
        {"place": RunningTotal("1")},
    )
    # Use enough tiles to produce one tile pair per task.
    min_tiles = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(distinct_df.sparkSession))
    )
    tile_size = f"greatest(least({tile_values} div length, {math.ceil(distinct_df.count() / min_tiles)}), 1)"
    tile_expr = f"(place - 1) div {tile_size} AS tile"
    tiled_df = checkpoint(
        ranked_df.selectExpr("node", "copies", "vector", "length", "leading", tile_expr)
    )
    bounds_df = tiled_df.groupBy("length", "tile").agg(
        F.min("leading").alias("low"), F.max("leading").alias("high")
    )
    # Maximum distance along any axis between unit vectors that meet the threshold.
    max_distance = math.sqrt(2 - 2 * threshold) + _PRUNING_TOLERANCE
    pairs_df = lookup(
        bounds_df.selectExpr("length", "tile AS left_tile", "high"),
        checkpoint(bounds_df.selectExpr("length", "tile AS right_tile", "low")),
        ["length"],
        where=f"left_tile <= right_tile AND low - high <= {max_distance}D",
        required=True,
    )
    assignments_df = pairs_df.drop("low", "high").withColumn(
        "tile", explode(array_distinct(array("left_tile", "right_tile")))
    )
    return lookup(
        tiled_df.drop("leading"),
        checkpoint(assignments_df),
        ["length", "tile"],
        required=True,
    )


@dataclass(frozen=True)
class _Block:
    """A block of a tile's vectors, with a coordinate slice and residual norms per pruning stage."""

    rows: np.ndarray
    stages: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def cut(
        cls, rows: np.ndarray, rotated: np.ndarray, stage_ends: np.ndarray
    ) -> Iterator["_Block"]:
        for start in range(0, len(rows), _BLOCK_ROWS):
            indices = rows[start : start + _BLOCK_ROWS]
            stage_coords = np.split(rotated[indices], stage_ends, axis=1)
            residual_norms = (
                np.linalg.norm(rotated[indices, end:], axis=1, keepdims=True)
                for end in stage_ends
            )
            yield cls(indices, list(zip(stage_coords, residual_norms)))

    def contenders(
        self, other: "_Block", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's rows whose upper bound reaches ``threshold`` in at least one pair."""
        left_idx = np.arange(len(self.rows))
        right_idx = np.arange(len(other.rows))
        dot_products = 0
        for (left_coords, left_residual), (right_coords, right_residual) in zip(
            self.stages, other.stages
        ):
            dot_products = (
                dot_products + left_coords[left_idx] @ right_coords[right_idx].T
            )
            is_candidate = (
                dot_products
                >= threshold - left_residual[left_idx] * right_residual[right_idx].T
            )
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_idx = left_idx[left_mask]
            right_idx = right_idx[right_mask]
            if not len(left_idx):
                break
            dot_products = dot_products[left_mask][:, right_mask]
        return self.rows[left_idx], other.rows[right_idx]


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the component root and match count for each vector with matches in a tile pair."""
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for left, right in _find_similar_pairs(tile_pair, axes, threshold):
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_components(roots, left, right)
    has_match = degrees > 0
    return pa.table(
        {
            "src": nodes[has_match],
            "dst": nodes[roots[has_match]],
            "links": degrees[has_match],
        }
    )


def _find_similar_pairs(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    matrix, squared_norms = _to_scaled_matrix(tile_pair["vector"].combine_chunks())
    rotated = _normalize_and_rotate(matrix, squared_norms, axes).astype(np.float32)
    stage_ends = (
        np.unique(
            np.searchsorted(np.cumsum(np.square(rotated).mean(axis=0)), _PRUNING_STAGES)
        )
        + 1
    )
    tiles = tile_pair["tile"].to_numpy()
    left_blocks, right_blocks = (
        list(
            _Block.cut(
                np.flatnonzero(tiles == tile_pair[side].to_numpy()), rotated, stage_ends
            )
        )
        for side in ("left_tile", "right_tile")
    )
    is_same_tile = tiles.min() == tiles.max()
    for i, left_block in enumerate(left_blocks):
        for right_block in right_blocks[i if is_same_tile else 0 :]:
            left, right = left_block.contenders(
                right_block, threshold - _PRUNING_TOLERANCE
            )
            norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            is_match = matrix[left] @ matrix[right].T / norm_products >= threshold
            if is_same_tile:
                is_match &= left[:, None] < right
            left_idx, right_idx = np.nonzero(is_match)
            yield left[left_idx], right[right_idx]
