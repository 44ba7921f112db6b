"""Per-ticker series windows.

Every indicator runs over one ticker's rows in date order with missing dates
last. Frames count rows, not days, and accept partial windows at the start.
All windows share one partitioning and ordering, so Spark evaluates them with
a single exchange and a single sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window(key: str = "ticker", order: str = "Date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())


def last_rows(n: int, key: str = "ticker", order: str = "Date") -> WindowSpec:
    """The current row and up to n - 1 rows before it."""
    return ticker_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def running(key: str = "ticker", order: str = "Date") -> WindowSpec:
    return ticker_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series(key: str = "ticker", order: str = "Date") -> WindowSpec:
    return ticker_window(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_valid(col: str, order: str = "Date") -> Column:
    """Aggregate: the column's value on the latest `order` where it is not NULL.

    Rows whose value or order is NULL are skipped, so different columns of one
    summary row may come from different dates.
    """
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order))).alias(col)
