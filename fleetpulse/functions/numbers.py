"""Numeric expressions: finiteness, lenient casts and two-decimal rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

#: Number forms that a cast accepts but JSON data doesn't mean: type suffixes (``85F``) and hexadecimal digits.
_NOT_DECIMAL = r"(?i)[0-9.][df]\s*$|0x"


def is_finite(col: Column) -> Column:
    """Not null, not NaN and not infinite. `NaN > 85` is true in Spark, so check first."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(_INF))


def text_to_double(text: Column) -> Column:
    """A JSON number's text, or a numeric string, as a double; null when not numeric.

    Overflowing JSON numbers reach us as the quoted text ``"Infinity"``.
    """
    return (
        F.when(text == F.lit('"Infinity"'), F.lit(_INF))
        .when(text == F.lit('"-Infinity"'), F.lit(-_INF))
        .when(text.rlike(_NOT_DECIMAL), F.lit(None).cast("double"))
        .otherwise(text.try_cast("double"))
    )


def lenient_long(text: Column) -> Column:
    """An integer, or a fractional number truncated toward zero, from text; null otherwise."""
    as_double = text_to_double(text)
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(is_finite(as_double), as_double.try_cast("bigint")),
    )


def round2(col: Column) -> Column:
    """Half-up to two decimals from the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(col, 2)


def round2_decimal(col: Column) -> Column:
    """The value as DECIMAL(38,2), rounded half up; renders as e.g. ``20.00`` and never ``-0.00``."""
    return col.try_cast("decimal(38,2)")


def fixed2_text(col: Column) -> Column:
    """Exactly two decimals, half up, period as decimal point, no grouping (``-0.001`` -> ``-0.00``)."""
    return F.format_string("%.2f", col)
