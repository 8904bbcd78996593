"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits. Each node stores the
bits common to its subtree that no ancestor already covers, so a search compares each bit once per
path and prunes a subtree as soon as the accumulated distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
# Approximate number of (fingerprint, node) visits held in memory per level during a search.
_VISITS = 2**15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each fingerprint in the reflected Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """An index over unsigned ``fingerprints``, which are compared only within their ``buckets``."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._values, buckets = fingerprints[self._order], buckets[self._order]
        self._bucket_ends = np.searchsorted(buckets, buckets, side="right")
        self._levels = []
        and_bits = or_bits = self._values
        while len(and_bits) > 1:
            bits = and_bits
            common_mask = ~(and_bits ^ or_bits)
            starts = np.arange(0, len(bits), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, _FAN_OUT)[: len(bits)]
            self._levels.append((bits, common_mask & parent_diff_mask))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of fingerprint index pairs within Hamming distance ``max_distance``."""
        queries = np.arange(len(self._values))
        root_visits = np.stack(
            [queries, np.zeros_like(queries), np.zeros_like(queries)]
        )
        pending = [(len(self._levels), root_visits)] if self._levels else []
        while pending:
            height, visits = pending.pop()
            if height == 0:
                yield self._order[visits[0]], self._order[visits[1]]
            elif visits.shape[1] > _VISITS:
                pending += [
                    (height, half) for half in np.array_split(visits, 2, axis=1)
                ]
            elif visits.size:
                pending.append(
                    (height - 1, self._descend(visits, height - 1, max_distance))
                )

    def _descend(
        self, visits: np.ndarray, height: int, max_distance: int
    ) -> np.ndarray:
        """Expand to children within ``max_distance`` that hold later entries of the same bucket."""
        query, node, distance = np.repeat(visits, _FAN_OUT, axis=1)
        node = node * _FAN_OUT + np.tile(np.arange(_FAN_OUT), visits.shape[1])
        span = _FAN_OUT**height
        in_range = ((node + 1) * span > query + 1) & (
            node * span < self._bucket_ends[query]
        )
        query = query[in_range]
        node = node[in_range]
        distance = distance[in_range]
        bits, mask = self._levels[height]
        distance += np.bitwise_count((self._values[query] ^ bits[node]) & mask[node])
        return np.stack([query, node, distance]).compress(
            distance <= max_distance, axis=1
        )
