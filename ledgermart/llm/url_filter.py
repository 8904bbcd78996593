"""Allow or block pages by host and path patterns, for rule lists of any size.

Rules are stored in an inverted index. Each is keyed by a token that every matching address must
contain: its literal token that occurs in the fewest pages. An address looks up candidate rules by
its own tokens, and only their regular expressions are evaluated. A small index is inlined in the
query plan to avoid shuffling the pages; a large one is joined.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    to_json,
    transform,
    translate,
    when,
)

from ledgermart.llm.columns import pack_rows, text_or_empty, unpack_rows
from ledgermart.operators.joins import semi_join, lookup
from ledgermart.storage.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    most_carried_rules: int = 500,
) -> DataFrame:
    """Add ``host``, ``path``, the highest-precedence matching ``rule`` and ``verdict`` to pages.

    A pattern is a host and a path prefix, such as ``example.com/en/``. It matches pages under that
    prefix on the host and all its subdomains. ``*`` is a wildcard within the host or the path, an
    empty host matches any host, and a trailing ``$`` anchors the end of the path. The longest
    pattern takes precedence; ties go to block rules, then to the first in code point order. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. Duplicate pages get identical results, and either input may be empty.

    Args:
        pages: rows with ``page_id`` and ``url``.
        rules: rows with ``pattern`` and ``verdict``. Rules are deduplicated, and rows with a null
            or empty value are ignored. A verdict other than allow or block raises an error.
        most_carried_rules: the maximum number of rules to inline in the query plan. Larger rule
            sets are joined instead. Does not affect the result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host = _ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)
    rows = pack_rows(pages, page_id=col("page_id"), host=host, path=path)
    rows = rows.withColumn("address", concat("host", "path"))
    index = checkpoint(
        index_rules(rules, rows.select(explode(_tokenize_address()).alias("token")))
    )
    match_rules = (
        _match_rules_inline
        if index.count() <= most_carried_rules
        else _match_rules_by_join
    )
    return unpack_rows(
        match_rules(rows, index),
        host=col("host"),
        path=col("path"),
        rule=col("rule.pattern"),
        verdict=coalesce("rule.verdict", lit(default)),
    )


def index_rules(rules: DataFrame, page_tokens: DataFrame) -> DataFrame:
    """Index each ``rule`` by its rarest ``token`` in ``page_tokens`` (one row per page and token).

    Ties go to the longest token. A rule with no complete literal token is indexed by the empty
    token, which every address has. Rules are structs that sort in precedence order.
    """
    rule_expr = f"struct(-length(pattern), verdict <> '{BLOCK}', pattern, verdict, regex) AS rule"
    rule_tokens = checkpoint(
        _compile_rules(rules).selectExpr(rule_expr, "explode(tokens) AS token")
    )
    token_counts = checkpoint(
        semi_join(page_tokens, rule_tokens, ["token"]).groupBy("token").count()
    )
    rarest_token = (
        "min_by(token, struct(coalesce(count, 0), -length(token), token)) AS token"
    )
    return (
        lookup(rule_tokens, token_counts, ["token"], few_per_key=True)
        .groupBy("rule")
        .agg(expr(rarest_token))
    )


def _tokenize_address() -> Column:
    return array_union(split("address", "[^A-Za-z0-9]+"), lit([""]))


def _match_rules_inline(rows: DataFrame, index: DataFrame) -> DataFrame:
    grouped_rules = index.groupBy("token").agg(collect_list("rule").alias("rules"))
    index_map = grouped_rules.selectExpr(
        "map_from_entries(collect_list(struct(token, rules))) AS index"
    )
    rules_by_token = from_json(
        lit(index_map.select(to_json("index")).first()[0]), index_map.dtypes[0][1]
    )
    candidates = flatten(
        array_compact(
            transform(_tokenize_address(), lambda token: rules_by_token[token])
        )
    )
    matches = F.filter(candidates, lambda rule: regexp_like("address", rule.regex))
    # Wrap the rule in a generator so it is evaluated once rather than once per field access.
    return rows.withColumn("rule", explode(array(array_min(matches))))


def _match_rules_by_join(rows: DataFrame, index: DataFrame) -> DataFrame:
    tokens = checkpoint(rows.select("address").distinct()).withColumn(
        "token", explode(_tokenize_address())
    )
    match_condition = "regexp_like(address, rule.regex)"
    matches = lookup(tokens, index, ["token"], where=match_condition, required=True)
    best_matches = checkpoint(
        matches.groupBy("address").agg(F.min("rule").alias("rule"))
    )
    return lookup(
        rows, best_matches, ["address"], few_per_key=True, identity=["page_id"]
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each distinct rule into a ``regex`` and its candidate index ``tokens``."""
    pattern = text_or_empty("pattern")
    verdict = text_or_empty("verdict")
    verdict_error = raise_error(concat(lit("unknown verdict: "), verdict))
    body = regexp_replace(pattern, r"\$\z", "")
    is_anchored = pattern.endswith("$")
    host = _ascii_lower(regexp_extract(body, "^[^/]*", 0))
    host = when(host == "", "*").otherwise(host)
    path = regexp_replace(body, "^[^/]*", "")
    end_anchor = when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        _glob_to_regex(path, ".*"),
        end_anchor,
    )
    # A token next to a wildcard or at the end of an unanchored path may be part of a longer token.
    full_glob = concat(host, path, when(end_anchor == "", "*").otherwise(""))
    segments = split(full_glob, "[^A-Za-z0-9*]+")
    tokens = F.filter(
        segments, lambda segment: (segment != "") & ~segment.contains("*")
    )
    return (
        rules.filter((pattern != "") & (verdict != ""))
        .select(
            pattern.alias("pattern"),
            when(verdict.isin(ALLOW, BLOCK), verdict)
            .otherwise(verdict_error)
            .alias("verdict"),
            regex.alias("regex"),
            when(size(tokens) > 0, tokens).otherwise(lit([""])).alias("tokens"),
        )
        .distinct()
    )


def _glob_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
