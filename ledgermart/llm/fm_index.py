"""A compressed FM-index over one shard of words, with vectorized search.

Backward search follows Ferragina and Manzini, "Opportunistic Data Structures with Applications"
(2000). Matching statistics follow Ohlebusch, Gog and Kügel (2010): a match that can't be extended
to the left is truncated on the right, which widens its suffix array interval to the parent interval.
"""

import numpy as np

# A stream is split into lanes of this many symbols, which are searched in lockstep.
_LANE = 192
_BLOCK = 32


class WaveletTree:
    """Rank queries on a sequence, using less than one bit per symbol above its entropy.

    Frequent symbols get short codes. The nodes of a level share one bit vector, left children
    first, so no pointers are needed. Every symbol up to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._depths = np.ceil(np.log2(len(symbols) / counts)).astype(np.int8)
        self._paths = np.zeros(len(counts), np.int64)
        self._levels = []
        nodes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            children = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._paths[leaves] = np.split(
                children, [len(children) - len(leaves)]
            )
        paths = self._paths[symbols]
        for level in range(self._depths.max()):
            paths = paths[: counts[self._depths > level].sum()]
            right = (paths >> level & 1).astype(bool)
            self._levels.append(
                (_build_rank_bitvector(right), len(right) - int(right.sum()))
            )
            paths = np.concatenate([paths.compress(~right), paths.compress(right)])
        alphabet = np.arange(len(counts))
        self._leaf_starts = self._descend(
            alphabet, np.zeros((1, len(counts)), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before each of ``positions[:, j]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        depth_order = np.argsort(-depths, kind="stable")
        paths = self._paths[symbols[depth_order]]
        cursors = positions.take(depth_order, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        for level, ((words, left_size), count) in enumerate(
            zip(self._levels, active_counts)
        ):
            pos = cursors[:, :count]
            word = words.take(pos >> 5)
            ones = (word >> 32) + np.bitwise_count(word & ((1 << (pos & 31)) - 1))
            pos -= ones
            pos += (paths[:count] >> level & 1) * (left_size + ones - pos)
        result = np.empty_like(cursors)
        result[:, depth_order] = cursors
        return result


def _build_rank_bitvector(bits: np.ndarray) -> np.ndarray:
    """Pack 32 bits into each int64, with the count of preceding set bits in its upper half."""
    padded = np.pad(bits, (0, 32 - len(bits) % 32))
    words = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
    popcounts = np.bitwise_count(words).astype(np.int64)
    return words | (np.cumsum(popcounts) - popcounts) << 32


class _LCPTree:
    """A range-minimum tree over the longest common prefix (LCP) array."""

    def __init__(self, lcp: np.ndarray):
        # Values are offset by one and padded with zero sentinels so every search terminates.
        values = np.pad(lcp + 1, 1)
        values = values.astype(np.min_scalar_type(values.max()))
        self._levels = []
        while not self._levels or len(values) > 1:
            self._levels.append(
                np.pad(values, (0, -len(values) % _BLOCK)).reshape(-1, _BLOCK)
            )
            values = self._levels[-1].min(axis=1)

    def enclosing(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each range and its common prefix length."""
        bound = self._levels[0].ravel()[ranges].max(axis=0)
        parents = [
            self._next_below(ranges[0], bound, -1),
            self._next_below(ranges[1], bound, 1),
        ]
        return np.stack(parents), bound - 1

    def _next_below(
        self, pos: np.ndarray, bound: np.ndarray, step: int, level=0
    ) -> np.ndarray:
        blocks = self._levels[level]
        offsets = np.arange(_BLOCK, dtype=np.int8)
        block = pos // _BLOCK
        offset = (pos % _BLOCK).astype(np.int8)
        below = (blocks[block] < bound[:, None]) & (
            offsets * step >= offset[:, None] * step
        )
        if (not_found := ~below.any(axis=1)).any():
            next_block = block[not_found] + step
            block[not_found] = self._next_below(
                next_block, bound[not_found], step, level + 1
            )
            below[not_found] = blocks[block[not_found]] < bound[not_found, None]
        return block * _BLOCK + offsets[::step][below[:, ::step].argmax(axis=1)]


class FMIndex:
    """Finds matches of up to ``max_length`` symbols in ``text``, without storing the text.

    The symbols of ``text`` must be contiguous integer IDs starting at zero.
    """

    def __init__(self, text: np.ndarray, max_length: int):
        terminated = np.append(text, text.max(initial=-1) + 1).astype(np.int64)
        suffixes, lcp = _build_suffix_and_lcp_arrays(terminated, max_length)
        counts = np.bincount(terminated)
        self._size = len(terminated)
        self._longest = max_length
        self._smaller = np.cumsum(counts) - counts
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._shared = _LCPTree(lcp)

    def matching_statistics(
        self, stream: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``stream``.

        A match must occur at least ``min_counts[position]`` times in the text; that threshold may
        only change at a position that matches nothing. Lengths are capped at ``max_length``.
        """
        result = np.zeros(len(stream), np.int64)
        stop = np.arange(0, len(stream), _LANE)
        pos = np.minimum(stop + _LANE + self._longest - 1, len(stream)) - 1
        ranges = np.tile([[0], [self._size]], len(stop))
        length = np.zeros(len(stop), np.int64)
        while len(pos):
            symbols = stream[pos]
            extended = self._smaller[symbols] + self._transform.rank(symbols, ranges)
            found = extended[1] - extended[0] >= min_counts[pos]
            ranges = np.where(found, extended, ranges)
            length = length + found
            found_in_lane = found & (pos < stop + _LANE)
            result[pos[found_in_lane]] = length[found_in_lane]
            if (retry := ~found & (length > 0)).any():
                ranges[:, retry], length[retry] = self._shared.enclosing(
                    ranges[:, retry]
                )
            pos = pos - ~retry
            if not (active := pos >= stop).all():
                pos = pos[active]
                stop = stop[active]
                ranges = ranges[:, active]
                length = length[active]
        return np.minimum(result, self._longest)


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array capped at ``max_length``.

    The last symbol of ``text`` must be unique.
    """
    size, width = len(text), 1
    ranks, ranks_by_width = text, {}
    while True:
        if width <= max_length:
            ranks_by_width[width] = ranks.astype(np.min_scalar_type(size))
        pairs = ranks * size + np.roll(ranks, -width)
        suffixes = np.argsort(pairs)
        ranks, width = np.zeros(size, np.int64), width * 2
        ranks[suffixes[1:]] = np.cumsum(np.diff(pairs[suffixes]) > 0)
        if ranks[suffixes[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int64)
    for width, ranks in reversed(ranks_by_width.items()):
        lcp += width * (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp])
    return suffixes, np.minimum(lcp, max_length)
