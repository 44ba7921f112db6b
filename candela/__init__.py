"""candela: daily market bars on Spark.

Ingest open/high/low/close/volume bars for any number of tickers, validate and
repair them, compute technical indicators and signals, publish them as
ticker-partitioned Parquet and report on them. Every operator is a function
from DataFrame to DataFrame built from Spark's own expressions, so Catalyst
plans the whole chain and the work runs in parallel over tickers.
"""

__version__ = "0.1.0"
