"""Cluster near duplicates. Tasks reduce their edges to spanning forests, which Spark merges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgermart.operators.graphs import connected_components
from ledgermart.operators.joins import lookup
from ledgermart.storage.scratch import checkpoint


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of ``left[i]`` and ``right[i]`` using vectorized union-find.

    ``roots`` maps each node to the smallest node in its component and is updated in place.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in the connected component of each ``node``.

    ``edges_df`` must have ``src`` and ``dst`` columns. Also adds ``component``, a representative
    node that identifies the component even if all its IDs are null. ``nodes_df`` is read twice.
    """
    components_df = checkpoint(connected_components(edges_df))
    members_df = lookup(nodes_df, components_df, ["node"], few_per_key=True)
    ids_df = (
        members_df.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("least_id").alias("id"))
    )
    labeled_df = lookup(
        members_df,
        checkpoint(ids_df),
        ["component"],
        few_per_key=True,
        identity=["node"],
    )
    return labeled_df.select(
        *nodes_df.columns,
        coalesce("component", "node").alias("component"),
        coalesce("id", "least_id").alias("component_id"),
    )
