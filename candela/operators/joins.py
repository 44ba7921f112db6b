"""Join helpers that broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side of at most this many rows and bytes is shipped whole to every task; beyond
# either the join shuffles and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: the length of texts and lists, and eight for any other value."""
    total = F.lit(8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind == "string":
            total = total + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{name}`")))), F.lit(0))
    return total.cast("bigint")


def is_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when `df` has no more rows and bytes than given. Reads at most max_rows + 1 rows."""
    held = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return held["rows"] <= max_rows and (held["bytes"] or 0) <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join `big` with a side expected to be small, broadcasting it only when it is.

    The size of `small` is checked first (a bounded job). When the check
    passes, `big` is not shuffled at all, so a hot key on the big side costs
    nothing extra. Otherwise this is an ordinary shuffle join.
    """
    if is_small(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
