"""Array expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Higher-order functions evaluate their lambda for every element. A lambda
    that reads a whole array from the row (say, a document's tokens, to look
    at neighbours) would otherwise see that array's defining expression
    inlined by the optimizer and recomputed per element. Binding the array
    first - a transform over a one-element array - keeps the work linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def shifted(arr: Column, k: int, element_type: str = "string") -> Column:
    """``arr`` moved right by ``k`` places (NULLs in front), same length."""
    pad = F.array_repeat(F.lit(None).cast(element_type), k)
    return F.slice(F.concat(pad, arr), 1, F.size(arr))
