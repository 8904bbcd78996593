"""Surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(string_cols: Sequence[str], numeric_cols: Sequence[str]) -> Column:
    """Hash the string and numeric columns of a row's grain into a 32-character hex key.

    The key is deterministic, so it is stable across task retries and batch replays. Strings are
    length-prefixed and nulls keep their position, so distinct grain values never serialise to
    the same hash input.
    """
    string_exprs = (f"string(`{name}`)" for name in string_cols)
    parts = [
        f"coalesce(string(octet_length({expr})), ''), {expr}" for expr in string_exprs
    ]
    parts += [f"coalesce(string(`{name}`), '')" for name in numeric_cols]
    return F.expr(f"md5(concat_ws('|', {', '.join(parts)}))")
