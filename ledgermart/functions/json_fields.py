"""Strict extraction of a single top-level field from a JSON string.

``get_json_object`` is too lenient for join keys: it accepts single quotes and trailing
text, normalises numbers (1.50 becomes 1.5) and returns objects and booleans as strings.
Spark's parser treats JSON nested about 1,000 levels deep as invalid, and so does this module.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
# Prefix that marks string and number values, since the parser returns every JSON type as a string.
_VALUE_MARKER = "="


def _checked(field: str) -> str:
    if not re.fullmatch(r"\w+", field, re.ASCII):
        raise ValueError(f"not a plain field name: {field!r}")
    return field


def _mark_field_values(text: Column, field: str) -> Column:
    """Prefix the field's string and number values with the marker, preserving JSON validity."""
    field_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)
    key_pattern = f'("{field_pattern}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})'
    replacements = {
        f'{key_pattern}"': f'$1"{_VALUE_MARKER}',
        f"{key_pattern}({_NUMBER_PATTERN})": f'$1"{_VALUE_MARKER}$2"',
        # Distinguish an explicit null from a missing key.
        f"{key_pattern}null": "$1false",
        # Truncate numbers outside strings, since the parser rejects very long ones.
        r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{2})[0-9]++': "$1$2",
    }
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _parse_json(text: Column, field: str) -> Column:
    """Parse ``text`` inside a wrapper object so that any type of JSON value is validated."""
    prefix = when(text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{"), '{"object":').otherwise(
        '{"other":'
    )
    schema = f"object struct<`{field}`: string>, broken string"
    # The parser would otherwise accept trailing text after the first value.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(
        is_single_value,
        from_json(concat(prefix, text, lit("}")), schema, _STRICT_JSON_OPTIONS),
    )


def _flat_object_pattern(field: str) -> str:
    """Build a regex for flat, escape-free objects in which ``field`` occurs once, as a string."""
    scalar = f'(?:"{_UNESCAPED_TEXT_PATTERN}"|{_NUMBER_PATTERN}|true|false|null)'
    other_member = f'{_WHITESPACE_PATTERN}(?!"{field}")"{_UNESCAPED_TEXT_PATTERN}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{scalar}{_WHITESPACE_PATTERN}'
    target_member = f'{_WHITESPACE_PATTERN}"{field}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"({_UNESCAPED_TEXT_PATTERN})"{_WHITESPACE_PATTERN}'
    return rf"\A{_WHITESPACE_PATTERN}\{{(?:{other_member},)*+{target_member}(?:,{other_member})*+\}}{_WHITESPACE_PATTERN}\z"


def with_json_field(df: DataFrame, column: str, field: str, value: str) -> DataFrame:
    """Extract the top-level ``field`` from the JSON in ``column`` into a new column ``value``.

    Strings are returned as their value, numbers as written, and anything else as null. Full
    parsing is several times more expensive, so rows that cannot contain the field are skipped
    and flat objects use a regex fast path.
    """
    may_contain_field = expr(
        rf"contains(`{column}`, '{field}') OR contains(`{column}`, r'\u00')"
    )
    return _extract_field(df, when(may_contain_field, col(column)), field, value).drop(
        "_json"
    )


def with_json_diagnostics(
    df: DataFrame, column: str, field: str, value: str, problem: str
) -> DataFrame:
    """Add ``value`` as ``with_json_field`` does, plus a reason code in ``problem`` if it is null.

    The reason codes are 'absent', 'invalid', 'not_object', 'no_key' and 'unusable'.
    """
    reason = f"""
        CASE WHEN `{column}` IS NULL THEN 'absent'
             WHEN {value} IS NOT NULL THEN NULL
             WHEN _json IS NULL OR _json.broken IS NOT NULL THEN 'invalid'
             WHEN _json.object IS NULL THEN 'not_object'
             WHEN _json.object.`{field}` IS NULL THEN 'no_key'
             ELSE 'unusable' END"""
    extracted = _extract_field(df, col(column), field, value)
    return extracted.selectExpr("* EXCEPT (_json)", f"{reason} AS {problem}")


def _extract_field(df: DataFrame, text: Column, field: str, value: str) -> DataFrame:
    """Add ``value``, plus the parsed ``_json`` for rows that fall back to the JSON parser."""
    field_path = f"_json.object.`{field}`"
    is_usable = f"_json.broken IS NULL AND startswith({field_path}, '{_VALUE_MARKER}')"
    return (
        df.withColumn(
            "_flat", regexp_extract(text, _flat_object_pattern(_checked(field)), 1)
        )
        .withColumn("_json", when(col("_flat") == "", _mark_field_values(text, field)))
        .withColumn("_json", _parse_json(col("_json"), field))
        .selectExpr(
            "* EXCEPT (_flat)",
            f"if(_flat = '', if({is_usable}, substr({field_path}, 2), NULL), _flat) AS {value}",
        )
    )
