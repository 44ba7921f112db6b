"""Parse landed CSV files, stored one text line per row, into raw bar rows.

Each delivery is one file and its first line is the header, so fields are
mapped by name per file. The header table (one row per file) is joined to the
lines after a size check, broadcast when small, so a huge file never gathers
in one task. Splitting, unquoting and date checks are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS
from candela.operators.joins import join_small

REQUIRED_FIELDS = BAR_COLUMNS

# A code point that no text may contain, to mark the commas between fields.
_FIELD_END = "\uffff"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _split_fields(line: Column) -> Column:
    """Fields of a CSV line; a quoted field loses its quotes and "" inside stands for ".

    Cut at its quotes, a line has the text outside quotes in every second
    piece; only commas there end a field. The work grows with the length of the line.
    """

    def unquote(x: Column) -> Column:
        inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
        return F.when(x.startswith('"') & x.endswith('"') & (F.length(x) >= 2), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    pieces = F.transform(F.split(line, '"', -1), lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(_FIELD_END))).otherwise(x))
    quoted = F.transform(F.split(F.array_join(pieces, '"'), _FIELD_END, -1), unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def split_landed_csv(lines: DataFrame) -> DataFrame:
    """Classify every line: header, skipped (empty), parsed or quarantined with a reason.

    Returns delivery_id, line_no, line, the bar fields as text, `Date` as a
    TIMESTAMP_NTZ at midnight, and `reason` (NULL for parsed rows).
    """
    first = lines.groupBy("delivery_id").agg(F.min("line_no").alias("_header_no"))
    headers = join_small(lines, first, "delivery_id").where(F.col("line_no") == F.col("_header_no")).select(
        "delivery_id",
        "_header_no",
        _split_fields(F.regexp_replace(_strip_cr(F.col("line")), "^\ufeff", "")).alias("_names"),
    )
    rows = join_small(lines, headers, "delivery_id", "inner")
    body = rows.where(F.col("line_no") != F.col("_header_no")).withColumn("_text", _strip_cr(F.col("line")))
    body = body.where(F.col("_text") != "")
    body = body.withColumn("_fields", _split_fields(F.col("_text")))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name))
        # A truncated line has fewer fields than the header; what it lacks is NULL.
        value = F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))
        return F.nullif(value, F.lit(""))

    has_all = F.lit(True)
    for name in REQUIRED_FIELDS:
        has_all = has_all & F.array_contains(F.col("_names"), F.lit(name))
    date_text = field("Date")
    parsed_date = F.when(date_text.rlike(_ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    reason = (
        F.when(~has_all, F.lit("header"))
        .when(F.size("_fields") != F.size("_names"), F.lit("field_count"))
        .when(parsed_date.isNull(), F.lit("bad_date"))
    )
    return body.select(
        "delivery_id",
        "line_no",
        "line",
        reason.alias("reason"),
        parsed_date.cast("timestamp_ntz").alias("Date"),
        *[field(c).alias(c) for c in ("Open", "High", "Low", "Close", "Volume", "ticker")],
    )


def ingest_landed_csv(lines: DataFrame) -> DataFrame:
    """Raw bar rows from landed CSV lines: delivery_id, line_no, Date, six text fields.

    Every non-empty data line lands in exactly one of this output and
    `csv_quarantine`.
    """
    return (
        split_landed_csv(lines)
        .where(F.col("reason").isNull())
        .select("delivery_id", "line_no", "Date", "Open", "High", "Low", "Close", "Volume", "ticker")
    )


def csv_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become bar rows, with the first reason that applies."""
    return split_landed_csv(lines).where(F.col("reason").isNotNull()).select("delivery_id", "line_no", "reason", "line")
