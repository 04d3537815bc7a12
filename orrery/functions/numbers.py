"""Strict decimal-number recognition for text fields.

Spark's string-to-double cast is lenient (it accepts ``1d``, ``inf`` and other spellings), so a field is first
checked against the accepted grammar: optional sign, digits with an optional decimal point, optional exponent, or
``NaN`` / ``Infinity``; white space around the number is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a number in a text field.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*$"


def is_number(col: Column) -> Column:
    """True when the text is a number by the grammar above; null text is not a number."""
    return F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(col: Column) -> Column:
    """The number as a double, or null when the text is not a number."""
    return F.when(is_number(col), col.try_cast("double"))
