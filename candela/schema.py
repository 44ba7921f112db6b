"""Declared schemas of the landed tables and of the tables this library writes.

Reading with a declared schema avoids inference jobs and pins types such as
TIMESTAMP_NTZ and the string partition column `ticker`.
"""

from pyspark.sql import types as T

from candela.config import BAR_COLUMNS, SIGNAL_COLUMNS, Windows

QUOTE_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.StringType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("vendor_payload", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("requested_period", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

LANDED_CSV = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("watchlist", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

BAR_FIELDS = T.StructType([T.StructField(c, T.DoubleType()) for c in ["Open", "High", "Low", "Close", "Volume"]])

CLEAN_BARS = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
    ]
)


def _fields(names: list[str]) -> list[T.StructField]:
    kinds = {f.name: f.dataType for f in CLEAN_BARS} | {"volume_sma_20": T.LongType()} | dict.fromkeys(SIGNAL_COLUMNS, T.BooleanType())
    return [T.StructField(name, kinds.get(name, T.DoubleType())) for name in names]


def enriched_bars(windows: Windows = Windows()) -> T.StructType:
    """The published dataset of a run with these indicator windows."""
    return T.StructType(_fields(windows.enriched_columns))


def summary(windows: Windows = Windows()) -> T.StructType:
    """The summary CSV of a run with these indicator windows."""
    return T.StructType(_fields(["ticker", *windows.summary_columns]) + [T.StructField("updated_at", T.StringType())])


ENRICHED_BARS = enriched_bars()
SUMMARY = summary()

TABLE_SCHEMAS = {
    "quote_feed": QUOTE_FEED,
    "deliveries": DELIVERIES,
    "landed_csv": LANDED_CSV,
    "universe": UNIVERSE,
}


def require_bar_columns(names: list[str]) -> None:
    """Raise ValueError naming every required bar column that is absent. Names are case-sensitive."""
    missing = [name for name in BAR_COLUMNS if name not in names]
    if missing:
        raise ValueError(f"missing required bar columns: {', '.join(missing)}")
