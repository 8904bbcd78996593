"""Compact encodings that reduce shuffle size. Spark's codec only compresses repeated sequences."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def pack_text(column: str) -> Column:
    """Encode a string column as binary, such that distinct strings have distinct encodings.

    Lower-case hex digests, such as surrogate keys, shrink to half their size. Other strings grow
    by the one-byte tag that identifies the encoding.
    """
    quoted = f"`{column}`"
    is_hex = f"octet_length({quoted}) % 2 = 0 AND NOT {quoted} RLIKE '[^0-9a-f]'"
    return expr(
        f"if({is_hex}, concat(unhex({quoted}), X'00'), concat(binary({quoted}), X'01'))"
    )


def unpack_text(column: str) -> Column:
    """Decode a column encoded by ``pack_text`` back to the original string."""
    payload = f"substr(`{column}`, 1, length(`{column}`) - 1)"
    tag = f"substr(`{column}`, -1)"
    return expr(f"if({tag} = X'00', lower(hex({payload})), string({payload}))")
