"""Detect benchmark contamination, including copies with changed numbers, names or units.

Runs entirely in the JVM. Texts are tokenized, ignoring case and punctuation. A text's *template*
replaces each number, name and unit with a typed placeholder (a slot). Sliding windows (n-grams) of
both forms are hashed and joined to the benchmark's windows. Matches at the same item-to-document
offset form an alignment, whose slots must be consistent: values repeated in the item must also
repeat in the document, and distinct names must stay distinct.

Boilerplate shared by many items, such as an instruction, is not joined to every item. Items with
the same shared windows and slot pattern form a *family*, represented by its shortest member. Other
members match the shared windows only in documents that also contain one of their non-shared windows.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermart.llm.columns import (
    document_key,
    join_document_results,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from ledgermart.operators.joins import semi_join, lookup
from ledgermart.storage.scratch import checkpoint, checkpointed

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen rupee rupees percent degree degrees
""".split()
# Words that are capitalized because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    the an this that these those there it he she they we you his her their its each every all some
    if when then after before since and but or so as at by for from in of on to with
    how what which who where why is are was were do does did can will find compute calculate solve
    let suppose given
""".split()

# Kana and Han are written without spaces, so each character is treated as a token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|\p{{Nd}}++(?:[.,]\p{{Nd}}++)*+|[{_CJK_RANGES}]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
# Estimated size of one hash in a broadcast table.
_HASH_BYTES = 64
_WINDOW_MATCH_CONDITION = "tokens = item_tokens OR template = item_template"


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    least_tokens: int = 13,
    least_share: float = 0.5,
    shortest_item: int = 5,
    few_items: int = 32,
    most_broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matched benchmark items, sorted by ID.

    Each leak has the ``item_id``, the ``share`` of the item's tokens that matched, and a
    ``verbatim`` flag. A verbatim leak requires ``least_tokens`` exactly matching tokens, or the
    entire item if it is shorter. Other leaks require the same number of template tokens, and at
    least ``least_share`` of the item, in consistent alignments. Items with identical tokens are
    deduplicated and reported under their minimum ID.

    Null and empty texts are never flagged, long texts are not truncated, and duplicate rows get
    identical results. IDs may be null or non-unique. An empty benchmark flags no rows.

    Args:
        docs_df: documents with ``doc_id`` and ``text`` columns.
        benchmark: benchmark items with ``item_id`` and ``text`` columns.
        window: the number of consecutive tokens that must match. Shorter items must match in full.
        shortest_item: the minimum item length in tokens. Shorter and null items are ignored.
        few_items: windows found in more items than this are treated as shared. A document that
            matches only a family's shared windows is still flagged, but under just one member.
        most_broadcast_bytes: the broadcast size limit. If the benchmark's windows exceed it, only
            their hashes are broadcast, in blocks of this size with one scan of ``docs_df`` per
            block. This does not affect the result.
    """
    if not 1 <= shortest_item <= window:
        raise ValueError("shortest_item must be between 1 and window")
    texts_df = docs_df.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    item_windows = _flag_shared_windows(
        _build_item_windows(benchmark, window, shortest_item), few_items
    )
    leaks_df = _aggregate_leaks(
        _find_candidate_matches(texts_df, item_windows, most_broadcast_bytes),
        least_tokens,
        least_share,
    )
    return unpack_rows(
        join_document_results(pack_rows(docs_df, key=document_key()), leaks_df),
        contaminated=isnotnull("leaks"),
        leaks=coalesce("leaks", array()),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with ``options``, leaving the rest unchanged."""
    packed_df = pack_rows(docs_df, doc_id=col("doc_id"), text=col("text"))
    return unpack_rows(
        find_contamination(packed_df, benchmark, **options).filter("NOT contaminated")
    )


def _canonicalize(df: DataFrame, key: str) -> DataFrame:
    """Tokenize ``text``, returning the ``key`` column, lowercase ``tokens`` and ``template``."""
    return (
        df.select(
            key, regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("written")
        )
        .withColumn("tokens", transform("written", lambda token: lower(token)))
        .select(
            key,
            "tokens",
            zip_with("written", "tokens", _to_placeholder).alias("template"),
        )
    )


def _to_placeholder(written: Column, token: Column) -> Column:
    is_name = (
        (written != token)
        & written.rlike(r"^\p{Lu}\p{Ll}")
        & ~token.isin(SENTENCE_OPENERS)
    )
    # Only tokens that start with an ASCII digit sort before ":".
    return (
        when((token < ":") | token.isin(NUMBER_WORDS), _NUMBER)
        .when(token.isin(UNITS), _UNIT)
        .when(is_name, _NAME)
        .otherwise(token)
    )


def _hash_windows(canonical_df: DataFrame) -> DataFrame:
    """Hash sliding windows of ``width`` tokens, emitting one row per ``start`` and form."""
    starts = "if(size(tokens) >= width, sequence(1, size(tokens) - width + 1), array())"
    hashes = (
        xxhash64(F.slice(form, "start", "width")) for form in ("tokens", "template")
    )
    windows_df = canonical_df.withColumn("start", explode(expr(starts)))
    return windows_df.withColumn("hash", explode(array(*hashes)))


@checkpointed
def _build_item_windows(
    benchmark: DataFrame, window: int, shortest_item: int
) -> DataFrame:
    item_struct = (
        "struct(item_id, size(tokens) AS size, xxhash64(tokens, template) AS hash)"
    )
    items_df = (
        _canonicalize(
            benchmark.select("item_id", text_or_empty().alias("text")), "item_id"
        )
        .groupBy("tokens", "template")
        .agg(F.min("item_id").alias("item_id"))
        .filter(size("tokens") >= shortest_item)
        .withColumn("width", least(size("tokens"), lit(window)))
        .withColumn("item", expr(item_struct))
    )
    windows_df = _hash_windows(items_df).selectExpr(
        "hash",
        "item",
        "start AS item_start",
        "slice(tokens, start, width) AS item_tokens",
        "slice(template, start, width) AS item_template",
    )
    # A template that is nearly all placeholders would match any numeric table or list of names.
    has_literals = (
        "4 * size(filter(item_template, t -> t NOT LIKE '<%')) >= size(item_template)"
    )
    return windows_df.filter(
        f"hash = xxhash64(item_tokens) OR {has_literals}"
    ).distinct()


@checkpointed
def _flag_shared_windows(item_windows: DataFrame, few_items: int) -> DataFrame:
    item_counts_df = item_windows.groupBy("hash").agg(
        count_distinct("item").alias("items")
    )
    shared_hashes_df = checkpoint(item_counts_df.filter(col("items") > few_items))
    joined_df = lookup(item_windows, shared_hashes_df, ["hash"], few_per_key=True)
    return joined_df.withColumn("shared", isnotnull("items")).drop("items")


def _find_candidate_matches(
    texts_df: DataFrame, item_windows: DataFrame, most_broadcast_bytes: int
) -> DataFrame:
    """Find candidate matches. Those where an item represents its family are flagged ``shared``."""
    unshared_df = item_windows.filter("NOT shared")
    shared = item_windows.filter("shared")
    if shared.isEmpty():
        return _match_windows(texts_df, unshared_df, most_broadcast_bytes)
    probes_df = checkpoint(
        unshared_df.union(semi_join(shared, _select_representatives(shared), ["item"]))
    )
    matches = checkpoint(_match_windows(texts_df, probes_df, most_broadcast_bytes))
    candidates_df = checkpoint(
        matches.filter("NOT shared").select("key", "item").distinct()
    )
    shared_hits_df = (
        matches.filter("shared")
        .select("key", "start", "hash", "tokens", "template")
        .distinct()
    )
    candidate_windows_df = lookup(
        candidates_df, shared.withColumn("shared", lit(False)), ["item"], required=True
    )
    return matches.unionByName(
        candidate_windows_df.join(shared_hits_df, ["key", "hash"]).filter(
            _WINDOW_MATCH_CONDITION
        )
    )


@checkpointed
def _select_representatives(shared: DataFrame) -> DataFrame:
    """Select each family's shortest ``item``, as it needs the fewest tokens to count as a leak."""
    slots = "filter(item_tokens, (token, no) -> item_template[no] LIKE '<%') AS slots"
    return (
        shared.groupBy("item")
        .agg(
            expr(
                f"sort_array(collect_list(struct(item_start, hash, {slots}))) AS windows"
            )
        )
        .withColumn("slots", flatten("windows.slots"))
        .groupBy(
            expr(
                "transform(windows, w -> (w.item_start - windows[0].item_start, w.hash))"
            ),
            expr("transform(slots, slot -> array_position(slots, slot))"),
        )
        .agg(expr("min_by(item, struct(item.size, item)) AS item"))
        .select("item")
    )


def _match_windows(
    texts_df: DataFrame, item_windows: DataFrame, most_broadcast_bytes: int
) -> DataFrame:
    """Join document and item windows on hash, then compare tokens to rule out hash collisions."""
    row_bytes = (
        "128 + 32 * size(item_tokens) + 2 * octet_length(array_join(item_tokens, ''))"
    )
    widths, estimated_bytes = item_windows.selectExpr(
        "collect_set(size(item_tokens))", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    width = explode(lit(sorted(widths)).cast("array<int>"))
    windows_df = _hash_windows(
        _canonicalize(texts_df, "key").withColumn("width", width)
    ).selectExpr(
        "key",
        "start",
        "hash",
        "slice(tokens, start, width) AS tokens",
        "slice(template, start, width) AS template",
    )
    if estimated_bytes <= most_broadcast_bytes:
        pairs_df = windows_df.join(broadcast(item_windows), "hash")
    else:
        hits_df = _filter_windows_by_hash(
            windows_df, item_windows, most_broadcast_bytes
        )
        pairs_df = lookup(
            hits_df, item_windows, ["hash"], required=True, identity=["key", "start"]
        )
    return pairs_df.filter(_WINDOW_MATCH_CONDITION)


def _filter_windows_by_hash(
    windows_df: DataFrame, item_windows: DataFrame, block_bytes: int
) -> DataFrame:
    """Keep windows whose hash is in the benchmark. Broadcast semi-joins avoid shuffling the rest."""
    hashes_df = checkpoint(item_windows.select("hash").distinct())
    num_blocks = max(1, math.ceil(hashes_df.count() * _HASH_BYTES / block_bytes))
    blocks = (
        hashes_df.filter(pmod("hash", lit(num_blocks)) == i) for i in range(num_blocks)
    )
    hits = (
        checkpoint(windows_df.join(broadcast(block), "hash", "left_semi"))
        for block in blocks
    )
    return reduce(DataFrame.union, hits)


@checkpointed
def _aggregate_leaks(
    matches: DataFrame, least_tokens: int, least_share: float
) -> DataFrame:
    """Aggregate ``leaks`` per contaminated document ``key``. Item length bounds the group size."""
    positions = "sequence(item_start, item_start + size(tokens) - 1)"
    slots = "filter(arrays_zip(item_template, item_tokens, tokens), s -> s.item_template LIKE '<%')"
    alignments_df = matches.groupBy(
        "key", "item", "shared", expr("start - item_start")
    ).agg(
        _array_union_agg(positions).alias("places"),
        _array_union_agg(f"if(tokens = item_tokens, {positions}, NULL)").alias(
            "unchanged"
        ),
        _array_union_agg(slots).alias("slots"),
    )
    name_slots = f"filter(slots, slot -> slot.item_template = '{_NAME}')"
    is_consistent = (
        "size(array_distinct(slots.item_tokens))"
        " = size(array_distinct(arrays_zip(slots.item_tokens, slots.tokens)))"
        f" AND size(array_distinct({name_slots}.tokens)) = size({name_slots})"
    )
    required_tokens = f"least({least_tokens}, item.size)"
    leak_struct = "struct(item.item_id, found / item.size AS share, verbatim)"
    return (
        alignments_df.groupBy("key", "item")
        .agg(
            size(_array_union_agg(f"if({is_consistent}, places, unchanged)")).alias(
                "found"
            ),
            size(_array_union_agg("unchanged")).alias("unchanged"),
        )
        .withColumn("verbatim", expr(f"unchanged >= {required_tokens}"))
        .filter(
            f"verbatim OR found >= greatest({required_tokens}, {least_share} * item.size)"
        )
        .groupBy("key")
        .agg(expr(f"sort_array(collect_list({leak_struct})) AS leaks"))
    )


def _array_union_agg(array_expr: str) -> Column:
    return expr(f"array_distinct(flatten(collect_set({array_expr})))")
