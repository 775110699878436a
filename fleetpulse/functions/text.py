"""Text predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import is_finite

# A label is present when it holds a character that is not white space in
# Java's sense (Character.isWhitespace): ASCII blanks and controls 0x1C-0x1F,
# line and paragraph separators, and the Unicode space separators except the
# no-break spaces U+00A0, U+2007 and U+202F.
_NOT_WHITESPACE = r"\P{javaWhitespace}"


def is_present(col: Column) -> Column:
    """True when ``col`` is non-null and not blank; `trim` misses tabs and U+2003."""
    return col.isNotNull() & col.rlike(_NOT_WHITESPACE)


def is_valid_sample(host: Column, name: Column, value: Column) -> Column:
    """The sample rule: host and metric name present, value a finite number.

    There is no range check and the timestamp is optional.
    """
    return is_present(host) & is_present(name) & is_finite(value)
