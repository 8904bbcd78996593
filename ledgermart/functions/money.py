"""Parse and round monetary amounts. Inputs are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

MONEY_TYPE = "decimal(38,2)"

# An ASCII decimal number with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: str) -> str:
    """Return a SQL predicate that a double is neither NaN nor infinite (null for null input)."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({value}) < double('Infinity')"


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if({is_finite(value)}, {value}, NULL)")


def cents(value: str) -> Column:
    """Round to cents, with ties away from zero. Null, NaN and infinity become null.

    Casting to ten decimal places first removes floating-point error, so that a computed
    1.4249999999999998 rounds as the intended 1.425.
    """
    return expr(f"CAST(try_cast({value} AS decimal(38,10)) AS {MONEY_TYPE})")


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null monetary amount with 0."""
    return coalesce(amount, expr(f"CAST(0 AS {MONEY_TYPE})"))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum monetary amounts over the rows matching ``where``, returning 0 if there are none."""
    amount = expr(amount) if isinstance(amount, str) else amount
    return zero_if_null(F.sum(amount if where is None else when(where, amount)))


def parse_fee(text: str) -> Column:
    """Parse a raw fee string as a double, or null if it is not a finite decimal number."""
    parsed = f"try_cast({text} AS double)"
    return expr(
        f"if({is_finite(parsed)} AND {text} RLIKE r'{_DECIMAL_PATTERN}', {parsed}, NULL)"
    )


def is_unreadable_fee(text: str) -> Column:
    """Check whether a fee string is non-null but cannot be parsed."""
    return expr(text).isNotNull() & parse_fee(text).isNull()
