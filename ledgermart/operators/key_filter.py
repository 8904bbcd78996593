"""A Bloom filter that prunes rows before a shuffle when the key set is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

from ledgermart.storage.scratch import checkpoint

# Each key sets three bits of one 64-bit word. At this load the false positive rate is about 1%.
_KEYS_PER_WORD = 4
# Caps the broadcast size in words, so very large key sets have a higher false positive rate.
_MOST_WORDS = 2**21
# Beyond this load the false positive rate would reach 50%.
_MAX_KEYS_PER_WORD = 32
# Building the filter shuffles one word per key, so it is only worthwhile with enough rows to prune.
_MAX_KEYS_PER_ROW = 2


def prefilter_by_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose ``key`` occurs in ``other_df``, possibly all of ``df``.

    Both inputs are read more than once, so they should be materialized.
    """
    key_type = dict(df.dtypes)[key]
    # Equal keys may hash differently if their types differ or they are compared using a collation.
    if key_type != dict(other_df.dtypes)[key] or "collate" in key_type:
        return df
    keys_df = other_df.select(key).filter(isnotnull(key))
    key_count = keys_df.count()
    if (
        key_count > _MOST_WORDS * _MAX_KEYS_PER_WORD
        or key_count > df.count() * _MAX_KEYS_PER_ROW
    ):
        return df
    hash_sql = f"xxhash64(`{key}`)"
    word_index = f"shiftrightunsigned({hash_sql}, 18) % {min(key_count // _KEYS_PER_WORD + 1, _MOST_WORDS)}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _place")).agg(
        expr(f"bit_or({bitmask}) AS _word")
    )
    might_contain = expr(f"{word_index} = _place AND (({bitmask}) & ~_word) = 0")
    return df.join(
        broadcast(checkpoint(bloom_filter, dense=True)), might_contain, "left_semi"
    )
