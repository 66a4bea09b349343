"""Lenient parsing of numbers held as text.

Exported review data holds prices like ``12.50``, ``unknown`` or ``$12.50``
and scores like ``4.0``, ``4/5`` or ``n/a``. These helpers return NULL for
anything that is not a plain decimal number instead of raising, and they
stay inside whole-stage code generation (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_value(text: Column | str) -> Column:
    """``text`` trimmed and read as a DOUBLE, or NULL when it is not a decimal number."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def score_value(score: Column | str) -> Column:
    """The text before the first ``/`` read as a decimal number (``4/5`` -> 4.0)."""
    s = F.col(score) if isinstance(score, str) else score
    return decimal_value(F.substring_index(s, "/", 1))


def text_length(text: Column | str) -> Column:
    """Number of Unicode code points, NULL for NULL text."""
    return F.char_length(F.col(text) if isinstance(text, str) else text)
