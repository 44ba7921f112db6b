"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, also where the result needs it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)
