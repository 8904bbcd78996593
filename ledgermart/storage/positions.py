"""Position bitmaps for selecting rows from Parquet files without shuffling full rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from ledgermart.storage.scratch import checkpoint

# Position columns: a row's source file and its row index within that file.
FILE, ROW = "_file", "_row"
IS_FOUND = "_is_found"

_WORDS_PER_BLOCK = 16
_BLOCK_EXPR = f"{ROW} div {64 * _WORDS_PER_BLOCK}"
_WORD = f"int({ROW} div 64 % {_WORDS_PER_BLOCK})"
_BIT = f"int({ROW} % 64)"
# Limit each broadcast to roughly this many blocks (about 20 MB), regardless of table size.
_BLOCKS_AT_ONCE = 2**16


class PositionBitmap:
    """A sparse bitmap of the file positions of ``matched_rows``, in blocks of one bit per row.

    Attributes:
        hits: the matched row count for each file with at least one match.
    """

    def __init__(self, matched_rows: DataFrame):
        word_exprs = (
            f"bit_or(if({_WORD} = {i}, shiftleft(1L, {_BIT}), 0))"
            for i in range(_WORDS_PER_BLOCK)
        )
        blocks = matched_rows.groupBy(FILE, expr(f"{_BLOCK_EXPR} AS _block"))
        self._blocks = checkpoint(
            blocks.agg(expr(f"array({', '.join(word_exprs)}) AS _words"))
        )
        hit_count = expr(
            "sum(aggregate(_words, 0, (hits, word) -> hits + bit_count(word)))"
        )
        file_stats = self._blocks.groupBy(FILE).agg(hit_count, count("*")).collect()
        self.hits = {file: hits for file, hits, _ in file_stats}
        self._sizes = {file: block_count for file, _, block_count in file_stats}

    def marked(
        self,
        files: Iterable[str],
        read_with_positions: Callable[[list[str]], DataFrame],
    ) -> Iterator[DataFrame]:
        """Read ``files`` in batches and yield each batch with an ``IS_FOUND`` match flag."""
        files = sorted(files)
        cumulative_blocks = dict(
            zip(files, accumulate(self._sizes[file] for file in files))
        )
        for _, group in groupby(
            files, lambda file: cumulative_blocks[file] // _BLOCKS_AT_ONCE
        ):
            batch_files = list(group)
            blocks = broadcast(self._blocks.filter(col(FILE).isin(batch_files)))
            yield (
                read_with_positions(batch_files)
                .withColumn("_block", expr(_BLOCK_EXPR))
                .join(blocks, [FILE, "_block"], "left")
                .withColumn(IS_FOUND, expr(f"getbit(_words[{_WORD}], {_BIT}) <=> 1"))
                .drop("_block", "_words")
            )
