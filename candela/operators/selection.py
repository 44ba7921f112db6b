"""Row selection and column checks on the raw bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import BAR_COLUMNS, DEFAULT_AS_OF, DEFAULT_PERIOD
from candela.functions import is_blank_bar, lookback_bounds, nan_to_null, parse_decimal, parse_volume
from candela.operators.joins import join_small
from candela.schema import require_bar_columns


def validate_columns(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Check the seven required bar columns and project to them in a fixed order.

    Names are case-sensitive. Raises ValueError naming every absent column.
    Columns in `keep` that exist (the arrival order `seq` by default) are
    carried in front, so deduplication can still use them.
    """
    require_bar_columns(df.columns)
    extra = [c for c in keep if c in df.columns and c not in BAR_COLUMNS]
    return df.select(*extra, *BAR_COLUMNS)


def drop_empty_bars(df: DataFrame) -> DataFrame:
    """Drop rows whose five bar fields are all missing; partly filled rows stay.

    For the double columns NaN counts as missing. Text such as 'n/a' or an
    empty string is a value here; typing decides what it means later.
    """
    return df.where(~is_blank_bar(F.col("Open"), F.col("High"), F.col("Low"), F.col("Close"), F.col("Volume")))


def _as_price(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_decimal(F.col(name))
    return nan_to_null(F.col(name).cast("double"))


def _as_volume(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_volume(F.col(name))
    value = nan_to_null(F.col(name).cast("double"))
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))


def coerce_types(df: DataFrame) -> DataFrame:
    """Type the bar fields and keep every row.

    Prices: text reading as a decimal number becomes that double, any other
    text becomes NULL, and NaN becomes NULL. Volume: an integer stays, a
    decimal number is truncated toward zero, anything else (NULL included)
    becomes 0. Date and ticker are unchanged; other columns pass through.
    """
    typed = {c: _as_price(df, c) for c in ("Open", "High", "Low", "Close")}
    typed["Volume"] = _as_volume(df, "Volume")
    return df.withColumns(typed)


def select_universe(feed: DataFrame, universe: DataFrame, watchlist: str | None = "broad") -> DataFrame:
    """Keep feed rows whose ticker is requested by the watchlist.

    Matching is exact (case and spaces count). Requested tickers absent from
    the feed are simply not matched, and repeated universe rows never repeat
    feed rows, because this is a semi join on the distinct requested tickers.
    The requested list is a configuration table; it is broadcast after a
    size check, so the feed is never shuffled for this filter.
    """
    requested = universe
    if watchlist is not None:
        requested = requested.where(F.col("watchlist") == F.lit(watchlist))
    requested = requested.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return join_small(feed, requested, "ticker", "left_semi").select(*feed.columns)


def lookback_period(df: DataFrame, as_of=DEFAULT_AS_OF, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Keep rows with `as_of - period < Date <= as_of` (calendar years and months).

    The predicate is a plain range on Date, so it reaches the Parquet scan.
    """
    return df.where(lookback_bounds(F.col("Date"), as_of, period))


def adjust_prices(df: DataFrame, adj_col: str = "adj_close") -> DataFrame:
    """Split- and dividend-adjust typed prices using the vendor's adjusted close.

    Where the adjusted close and Close are both present (not NULL or NaN) and
    Close is not 0, Open, High and Low are scaled by adj_close / Close and
    Close becomes adj_close. Other rows pass unchanged. A frame without the
    adjusted column passes through.
    """
    if adj_col not in df.columns:
        return df
    adj = nan_to_null(F.col(adj_col))
    usable = adj.isNotNull() & F.col("Close").isNotNull() & (F.col("Close") != 0)
    factor = adj / F.col("Close")
    return df.withColumns(
        {
            "Open": F.when(usable, F.col("Open") * factor).otherwise(F.col("Open")),
            "High": F.when(usable, F.col("High") * factor).otherwise(F.col("High")),
            "Low": F.when(usable, F.col("Low") * factor).otherwise(F.col("Low")),
            "Close": F.when(usable, adj).otherwise(F.col("Close")),
        }
    )


UNION_COLUMNS = ["delivery_id", "seq", "line_no", "Date", "Open", "High", "Low", "Close", "Volume", "ticker", "adj_close"]


def union_feeds(feed: DataFrame, parsed_csv: DataFrame) -> DataFrame:
    """Stack feed rows and parsed CSV rows by column name, keeping duplicates.

    Feed rows keep their values and have no line number; CSV rows have no
    arrival number or adjusted close, and their High, Low and Close text is
    read as numbers (other text becomes NULL). Open and Volume stay text for
    typing later. Raises ValueError when both inputs are empty.
    """
    rows = feed.select(
        "delivery_id", "seq", F.lit(None).cast("int").alias("line_no"), "Date", "Open", "High", "Low", "Close", "Volume", "ticker", "adj_close"
    )
    lines = parsed_csv.select(
        "delivery_id",
        F.lit(None).cast("bigint").alias("seq"),
        "line_no",
        "Date",
        "Open",
        *[parse_decimal(F.col(c)).alias(c) for c in ("High", "Low", "Close")],
        "Volume",
        "ticker",
        F.lit(None).cast("double").alias("adj_close"),
    )
    if rows.isEmpty() and lines.isEmpty():
        raise ValueError("no bar rows in any feed")
    return rows.unionByName(lines).select(*UNION_COLUMNS)
