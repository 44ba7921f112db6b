"""Helpers shared by the tests: scale folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["quote_feed", "deliveries", "landed_csv", "universe", "wide_download"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        # After toPandas a NULL double is NaN too, so both read as missing.
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        # DuckDB gives a date column as timestamps.
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _adjacent_rounding(x: float, y: float, digits: int | None) -> bool:
    """Both values are the two roundings of one tie: they differ by one unit in the last decimal."""
    if digits is None:
        return False
    unit = 10.0 ** -digits
    return math.isclose(abs(x - y), unit, rel_tol=1e-6)


def compare_rows(
    got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, rounded: dict[str, int] | None = None
) -> list[str]:
    """Multiset comparison with a relative tolerance on floats; returns readable differences.

    `rounded` maps columns rounded to a number of decimals; there the two
    sides may differ by one unit in the last decimal, which happens only when
    the unrounded value sits on a rounding tie and the engines add in a
    different order.
    """
    rounded = rounded or {}
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got), key=_key)
    w = sorted(rows_of(want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
        return problems
    for a, b in zip(g, w):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) and not _adjacent_rounding(x, y, rounded.get(col)):
                    problems.append(f"{col}: {x!r} != {y!r} in {a}")
            elif isinstance(x, bool) or isinstance(y, bool):
                if bool(x) != bool(y):
                    problems.append(f"{col}: {x!r} != {y!r} in {a}")
            elif x != y and not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and float(x) == float(y)):
                problems.append(f"{col}: {x!r} != {y!r} in {a}")
        if len(problems) > 10:
            break
    return problems


# Decimals kept by each rounded indicator column.
ROUNDED = {
    "sma_20": 4,
    "sma_50": 4,
    "bb_upper": 4,
    "bb_mid": 4,
    "bb_lower": 4,
    "bb_pct": 4,
    "daily_return": 4,
    "cumulative_return": 4,
    "rsi_14": 2,
    "volume_ratio": 3,
}
