"""DuckDB SQL stating what the named queries return, over the landed tables as views.

This is an independent statement of each query's result, used by the tests
to check the Spark plans: the same rules written as one SQL query each, with
DuckDB's own window, aggregate and rounding functions. `R(x, d)` below is
NumPy-style rounding: scale, round half to even, scale back, clear -0.0.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = r"[+-]?[0-9]+"

AS_OF = "TIMESTAMP '2026-12-31 00:00:00'"
SINCE = "TIMESTAMP '2026-10-01 00:00:00'"

W = "PARTITION BY ticker ORDER BY Date ASC NULLS LAST"


def _r(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10**d}.0, 0) / {10**d}.0 + 0.0)"


def _rows(n: int) -> str:
    return f"({W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


NOT_BLANK = (
    "NOT (Open IS NULL AND (High IS NULL OR isnan(High)) AND (Low IS NULL OR isnan(Low)) "
    "AND (Close IS NULL OR isnan(Close)) AND Volume IS NULL)"
)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


TYPED_VALUES = f"""
    CASE WHEN regexp_full_match(Open, '{DECIMAL_RE}') THEN TRY_CAST(Open AS DOUBLE) END AS Open,
    {_nan_null('High')} AS High,
    {_nan_null('Low')} AS Low,
    {_nan_null('Close')} AS Close,
    COALESCE(
        CASE WHEN regexp_full_match(Volume, '{INTEGER_RE}') THEN TRY_CAST(Volume AS BIGINT) END,
        CASE WHEN regexp_full_match(Volume, '{DECIMAL_RE}') THEN TRY_CAST(trunc(TRY_CAST(Volume AS DOUBLE)) AS BIGINT) END,
        0) AS Volume"""


def _fill(c: str) -> str:
    return (
        f"COALESCE(last_value({c} IGNORE NULLS) OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    )


COMPLETE = "Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL"
BAR = "Date, Open, High, Low, Close, Volume, ticker"
ENRICHED_COLUMNS = (
    f"{BAR}, sma_20, sma_50, rsi_14, bb_upper, bb_mid, bb_lower, bb_pct, daily_return, cumulative_return, "
    "volume_sma_20, volume_ratio, golden_cross, death_cross, rsi_oversold, rsi_overbought"
)


def typed_ctes(source: str = "quote_feed", extra: str = "") -> list[str]:
    """Non-blank rows with a ticker, typed. `extra` adds columns carried from the source."""
    return [
        f"raw AS (SELECT * FROM {source} WHERE ticker IS NOT NULL AND {NOT_BLANK})",
        f"typed AS (SELECT seq, delivery_id, Date, ticker, adj_close{extra}, {TYPED_VALUES} FROM raw)",
    ]


def dedup_first_cte(src: str = "typed") -> str:
    return f"dedup AS (SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY ticker, Date ORDER BY seq) = 1)"


def clean_ctes(src: str = "dedup") -> list[str]:
    return [
        f"filled AS (SELECT Date, {_fill('Open')}, {_fill('High')}, {_fill('Low')}, {_fill('Close')}, Volume, ticker FROM {src})",
        f"clean AS (SELECT {BAR} FROM filled WHERE {COMPLETE})",
    ]


def enrich_ctes(src: str = "clean") -> list[str]:
    """The fifteen indicator columns over clean bars, ending in the CTE `enriched`."""
    return [
        f"""e1 AS (SELECT *,
            avg(Close) OVER {_rows(20)} AS m20,
            avg(Close) OVER {_rows(50)} AS m50,
            stddev_samp(Close) OVER {_rows(20)} AS s20,
            avg(Volume) OVER {_rows(20)} AS vm,
            lag(Close) OVER ({W}) AS prev_close
          FROM {src})""",
        f"""e2 AS (SELECT *,
            {_r('m20', 4)} AS sma_20,
            {_r('m50', 4)} AS sma_50,
            {_r('m20 + 2.0 * s20', 4)} AS bb_upper,
            {_r('m20', 4)} AS bb_mid,
            {_r('m20 - 2.0 * s20', 4)} AS bb_lower,
            {_r('(Close / NULLIF(prev_close, 0.0) - 1.0) * 100.0', 4)} AS daily_return,
            CAST(round_even(vm, 0) AS BIGINT) AS volume_sma_20,
            Close - prev_close AS d
          FROM e1)""",
        f"""e3 AS (SELECT *,
            lag(sma_20) OVER ({W}) AS ps,
            lag(sma_50) OVER ({W}) AS pl,
            avg(CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END) OVER {_rows(14)} AS gain,
            avg(CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END) OVER {_rows(14)} AS loss,
            product(1.0 + daily_return / 100.0) OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
          FROM e2)""",
        f"""e4 AS (SELECT *,
            {_r('100.0 - 100.0 / (1.0 + gain / NULLIF(loss, 0.0))', 2)} AS rsi_14,
            {_r('(Close - bb_lower) / NULLIF(bb_upper - bb_lower, 0.0)', 4)} AS bb_pct,
            CASE WHEN daily_return IS NOT NULL THEN {_r('(growth - 1.0) * 100.0', 4)} END AS cumulative_return,
            {_r('CAST(Volume AS DOUBLE) / NULLIF(CAST(volume_sma_20 AS DOUBLE), 0.0)', 3)} AS volume_ratio,
            COALESCE(sma_20 > sma_50 AND ps <= pl, false) AS golden_cross,
            COALESCE(sma_20 < sma_50 AND ps >= pl, false) AS death_cross
          FROM e3)""",
        f"""enriched AS (SELECT {BAR}, sma_20, sma_50, rsi_14, bb_upper, bb_mid, bb_lower, bb_pct, daily_return,
            cumulative_return, volume_sma_20, volume_ratio, golden_cross, death_cross,
            COALESCE(rsi_14 < 30, false) AS rsi_oversold, COALESCE(rsi_14 > 70, false) AS rsi_overbought
          FROM e4)""",
    ]


def _with(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


CLEAN_CHAIN = typed_ctes() + [dedup_first_cte()] + clean_ctes()
ENRICHED_CHAIN = CLEAN_CHAIN + enrich_ctes()

# ------------------------------------------------------------------ raw feed

VALIDATE_COLUMNS = f"SELECT seq, {BAR} FROM quote_feed"

LOOKBACK_PERIOD = f"SELECT * FROM quote_feed WHERE Date > {AS_OF} - INTERVAL 2 YEAR AND Date <= {AS_OF}"

SELECT_UNIVERSE = (
    "SELECT * FROM quote_feed WHERE ticker IN (SELECT ticker FROM universe WHERE watchlist = 'broad' AND ticker IS NOT NULL)"
)

DROP_EMPTY_BARS = f"SELECT * FROM quote_feed WHERE {NOT_BLANK}"

COERCE_TYPES = f"SELECT seq, Date, {TYPED_VALUES}, ticker FROM quote_feed"

ADJUST_PRICES = f"""
WITH t AS (SELECT seq, ticker, Date, adj_close, {TYPED_VALUES} FROM quote_feed),
u AS (SELECT *, adj_close IS NOT NULL AND NOT isnan(adj_close) AND Close IS NOT NULL AND Close <> 0 AS ok FROM t)
SELECT seq, ticker, Date,
    CASE WHEN ok THEN Open * (adj_close / Close) ELSE Open END AS Open,
    CASE WHEN ok THEN High * (adj_close / Close) ELSE High END AS High,
    CASE WHEN ok THEN Low * (adj_close / Close) ELSE Low END AS Low,
    CASE WHEN ok THEN adj_close ELSE Close END AS Close
FROM u"""

INGEST_COVERAGE = f"""
WITH req AS (SELECT DISTINCT ticker FROM universe WHERE watchlist = 'broad' AND ticker IS NOT NULL),
c AS (SELECT ticker, count(*) FILTER (WHERE {NOT_BLANK}) AS ok_rows, count(*) AS all_rows FROM quote_feed GROUP BY ticker)
SELECT req.ticker, COALESCE(ok_rows, 0) AS rows,
    CASE WHEN ok_rows > 0 THEN 'ok' WHEN all_rows > 0 THEN 'empty' ELSE 'missing' END AS status
FROM req LEFT JOIN c USING (ticker)"""

# ------------------------------------------------------------------ cleaning

DEDUP_BARS = _with(typed_ctes() + [dedup_first_cte()], f"SELECT seq, {BAR} FROM dedup")
FILL_PRICES = _with(typed_ctes() + [dedup_first_cte(), clean_ctes()[0]], f"SELECT {BAR} FROM filled")
CLEAN_BARS = _with(CLEAN_CHAIN, f"SELECT {BAR} FROM clean")
DROP_UNFILLABLE = CLEAN_BARS
SORT_BARS = _with(CLEAN_CHAIN, f"SELECT {BAR} FROM clean ORDER BY ticker, Date NULLS LAST")

JUMPS = f"""jumps AS (SELECT ticker, Date, Close, lag(Close) OVER ({W}) AS prev_close FROM clean),
flagged AS (SELECT *, CASE WHEN prev_close IS NULL THEN false WHEN prev_close = 0 THEN Close <> 0
    ELSE abs(Close / prev_close - 1) > 0.5 END AS is_jump FROM jumps)"""

FLAG_JUMPS = _with(CLEAN_CHAIN + [JUMPS], "SELECT ticker, Date, Close, is_jump FROM flagged")

JUMP_AUDIT = _with(
    CLEAN_CHAIN + [JUMPS],
    "SELECT ticker, Date, prev_close, Close, Close / NULLIF(prev_close, 0) - 1 AS move FROM flagged WHERE is_jump",
)



def _jumped(cur: str, prev: str) -> str:
    return f"COALESCE(CASE WHEN {prev} IS NULL THEN false WHEN {prev} = 0 THEN {cur} <> 0 ELSE abs({cur} / {prev} - 1) > 0.5 END, false)"


JUMP_CAUSES = _with(
    CLEAN_CHAIN
    + [
        f"""around AS (SELECT ticker, Date, Close, lag(Close) OVER ({W}) AS prev_close,
        lag(Close, 2) OVER ({W}) AS prev2, lead(Close) OVER ({W}) AS next_close FROM clean)"""
    ],
    f"""SELECT ticker, Date, prev_close, Close, next_close, Close / NULLIF(prev_close, 0) - 1 AS move,
        CASE WHEN prev2 IS NOT NULL AND {_jumped("prev_close", "prev2")} AND NOT {_jumped("Close", "prev2")} THEN 'reversal'
             WHEN next_close IS NULL THEN 'unconfirmed'
             WHEN NOT {_jumped("next_close", "prev_close")} THEN 'spike'
             ELSE 'persistent' END AS cause
    FROM around WHERE {_jumped("Close", "prev_close")}""",
)

STALE_TICKERS = _with(
    CLEAN_CHAIN
    + [
        f"""newest AS (SELECT ticker, max(Date) FILTER (WHERE Date <= {AS_OF}) AS last_date FROM clean GROUP BY ticker)""",
        "req AS (SELECT DISTINCT ticker FROM universe WHERE watchlist = 'broad' AND ticker IS NOT NULL)",
        f"""behind AS (SELECT req.ticker, last_date,
            date_diff('day', CAST(last_date AS DATE), CAST({AS_OF} AS DATE)) AS days_behind
            FROM req LEFT JOIN newest USING (ticker))""",
    ],
    """SELECT ticker, last_date, days_behind, CASE WHEN last_date IS NULL THEN 'no_bars' ELSE 'stale' END AS status
    FROM behind WHERE last_date IS NULL OR days_behind > 7""",
)

UNFILLABLE_TICKERS = _with(
    typed_ctes() + [dedup_first_cte()],
    """SELECT ticker, rows, missing FROM (
        SELECT ticker, count(*) AS rows,
            concat_ws(',', CASE WHEN count(Open) = 0 THEN 'Open' END, CASE WHEN count(High) = 0 THEN 'High' END,
                           CASE WHEN count(Low) = 0 THEN 'Low' END, CASE WHEN count(Close) = 0 THEN 'Close' END) AS missing
        FROM dedup GROUP BY ticker) WHERE missing <> ''""",
)

CLEANING_REPORT = _with(
    CLEAN_CHAIN
    + [
        JUMPS,
        "r_in AS (SELECT ticker, count(*) AS rows_in FROM typed GROUP BY ticker)",
        """r_fill AS (SELECT ticker, count(*) AS kept,
            sum((Open IS NULL)::INT + (High IS NULL)::INT + (Low IS NULL)::INT + (Close IS NULL)::INT) AS unfilled_cells
            FROM filled GROUP BY ticker)""",
        "r_out AS (SELECT ticker, count(*) AS rows_out, count(*) FILTER (WHERE is_jump) AS jumps FROM flagged GROUP BY ticker)",
        """per AS (SELECT ticker, rows_in, rows_in - COALESCE(kept, 0) AS duplicates_removed,
            COALESCE(unfilled_cells, 0) AS unfilled_cells, COALESCE(jumps, 0) AS jumps, COALESCE(rows_out, 0) AS rows_out
            FROM r_in LEFT JOIN r_fill USING (ticker) LEFT JOIN r_out USING (ticker))""",
    ],
    """SELECT ticker, rows_in, duplicates_removed, unfilled_cells, jumps, rows_out FROM per
    UNION ALL
    SELECT NULL, sum(rows_in), sum(duplicates_removed), sum(unfilled_cells), sum(jumps), sum(rows_out) FROM per""",
)

CONFLICTING_REDELIVERIES = f"""
WITH r AS (SELECT * FROM quote_feed WHERE ticker IS NOT NULL AND Date IS NOT NULL AND {NOT_BLANK}),
t AS (SELECT seq, delivery_id, Date, ticker, {TYPED_VALUES} FROM r),
l AS (SELECT t.*, d.landed_at FROM t LEFT JOIN deliveries d USING (delivery_id)),
g AS (
    SELECT ticker, Date, count(*) AS copies,
        count(DISTINCT (Open, High, Low, Close, Volume)) AS variants,
        arg_min_null(Close, seq) AS first_close,
        arg_max_null(Close, (landed_at IS NOT NULL, landed_at, seq)) AS newest_close,
        count(DISTINCT Close) AS distinct_closes
    FROM l GROUP BY ticker, Date
)
SELECT ticker, Date, copies, first_close, newest_close, distinct_closes FROM g WHERE copies >= 2 AND variants > 1"""

COERCION_AUDIT = f"""
WITH r AS (SELECT * FROM quote_feed WHERE {NOT_BLANK}),
cells AS (
    SELECT seq, ticker, 'Open' AS "column", Open AS raw,
        CASE WHEN Open IS NOT NULL AND NOT regexp_full_match(Open, '{DECIMAL_RE}') THEN 'null' END AS outcome FROM r
    UNION ALL SELECT seq, ticker, 'High', 'NaN', CASE WHEN isnan(High) THEN 'null' END FROM r
    UNION ALL SELECT seq, ticker, 'Low', 'NaN', CASE WHEN isnan(Low) THEN 'null' END FROM r
    UNION ALL SELECT seq, ticker, 'Close', 'NaN', CASE WHEN isnan(Close) THEN 'null' END FROM r
    UNION ALL SELECT seq, ticker, 'Volume', Volume,
        CASE WHEN Volume IS NOT NULL AND regexp_full_match(Volume, '{INTEGER_RE}') THEN NULL
             WHEN Volume IS NOT NULL AND regexp_full_match(Volume, '{DECIMAL_RE}') THEN 'truncated' ELSE 'zero' END FROM r
)
SELECT seq, ticker, "column", raw, outcome FROM cells WHERE outcome IS NOT NULL"""

LATE_ARRIVALS = f"""
WITH r AS (SELECT * FROM quote_feed WHERE ticker IS NOT NULL AND Date IS NOT NULL AND {NOT_BLANK}),
f AS (SELECT ticker, Date, arg_min(delivery_id, seq) AS delivery_id FROM r GROUP BY ticker, Date),
l AS (SELECT f.ticker, f.Date, d.landed_at AS first_landed FROM f LEFT JOIN deliveries d USING (delivery_id))
SELECT ticker, Date, first_landed,
    CAST(floor(date_diff('microsecond', Date, first_landed) / 86400000000.0) AS BIGINT) AS delay_days
FROM l WHERE first_landed > Date + INTERVAL 7 DAY"""

DELIVERY_PROFILE = f"""
WITH f AS (SELECT delivery_id, count(*) AS rows, count(*) FILTER (WHERE NOT ({NOT_BLANK})) AS blank_rows,
        count(DISTINCT ticker) AS tickers, min(Date) AS min_date, max(Date) AS max_date
    FROM quote_feed GROUP BY delivery_id),
c AS (SELECT delivery_id, count(DISTINCT line_no) AS csv_lines FROM landed_csv GROUP BY delivery_id)
SELECT d.delivery_id, d.source, d.landed_at, COALESCE(rows, 0) AS rows, COALESCE(blank_rows, 0) AS blank_rows,
    COALESCE(tickers, 0) AS tickers, min_date, max_date, COALESCE(csv_lines, 0) AS csv_lines
FROM deliveries d LEFT JOIN f USING (delivery_id) LEFT JOIN c USING (delivery_id)"""

# ------------------------------------------------------------------ indicators


def _enriched_select(cols: str) -> str:
    return _with(ENRICHED_CHAIN, f"SELECT {cols} FROM enriched")


ADD_INDICATORS = _enriched_select(ENRICHED_COLUMNS)
SMA = _enriched_select("ticker, Date, sma_20, sma_50")
RSI = _enriched_select("ticker, Date, rsi_14")
BOLLINGER_BANDS = _enriched_select("ticker, Date, bb_upper, bb_mid, bb_lower")
BOLLINGER_PCT = _enriched_select("ticker, Date, bb_pct")
DAILY_RETURN = _enriched_select("ticker, Date, daily_return")
CUMULATIVE_RETURN = _enriched_select("ticker, Date, cumulative_return")
VOLUME_SMA = _enriched_select("ticker, Date, volume_sma_20")
VOLUME_RATIO = _enriched_select("ticker, Date, volume_ratio")
GOLDEN_CROSS = _enriched_select("ticker, Date, golden_cross")
DEATH_CROSS = _enriched_select("ticker, Date, death_cross")
RSI_FLAGS = _enriched_select("ticker, Date, rsi_oversold, rsi_overbought")

ADJUSTED_INDICATORS = _with(
    typed_ctes()
    + [
        """adj AS (SELECT seq, Date, ticker, Volume,
            CASE WHEN ok THEN Open * (adj_close / Close) ELSE Open END AS Open,
            CASE WHEN ok THEN High * (adj_close / Close) ELSE High END AS High,
            CASE WHEN ok THEN Low * (adj_close / Close) ELSE Low END AS Low,
            CASE WHEN ok THEN adj_close ELSE Close END AS Close
          FROM (SELECT *, adj_close IS NOT NULL AND NOT isnan(adj_close) AND Close IS NOT NULL AND Close <> 0 AS ok FROM typed))""",
        dedup_first_cte("adj"),
    ]
    + clean_ctes()
    + enrich_ctes(),
    f"SELECT {ENRICHED_COLUMNS} FROM enriched",
)

SIGNAL_EVENTS = _with(
    ENRICHED_CHAIN,
    """SELECT ticker, Date, 'golden_cross' AS signal, Close FROM enriched WHERE golden_cross
    UNION ALL SELECT ticker, Date, 'death_cross', Close FROM enriched WHERE death_cross
    UNION ALL SELECT ticker, Date, 'rsi_oversold', Close FROM enriched WHERE rsi_oversold
    UNION ALL SELECT ticker, Date, 'rsi_overbought', Close FROM enriched WHERE rsi_overbought""",
)

ABNORMAL_VOLUME_DAYS = _enriched_select("ticker, Date, Volume, volume_sma_20, volume_ratio").replace(
    "FROM enriched", "FROM enriched WHERE volume_ratio > 1.5"
)

# ------------------------------------------------------------------ reports


def _last_valid(c: str) -> str:
    return f"arg_max({c}, Date) FILTER (WHERE {c} IS NOT NULL AND Date IS NOT NULL) AS {c}"


SUMMARY_COLS = ["Close", "daily_return", "cumulative_return", "Volume", "volume_ratio", "rsi_14", "sma_20", "sma_50", "golden_cross", "death_cross"]
SNAPSHOT_COLS = ["Close", "daily_return", "cumulative_return", "rsi_14", "volume_ratio", "golden_cross", "death_cross", "rsi_oversold", "rsi_overbought"]

TICKER_SUMMARY = _with(ENRICHED_CHAIN, f"SELECT ticker, {', '.join(_last_valid(c) for c in SUMMARY_COLS)} FROM enriched GROUP BY ticker")

SNAPSHOT_CTE = f"snapshot AS (SELECT ticker, max(Date) AS Date, {', '.join(_last_valid(c) for c in SNAPSHOT_COLS)} FROM enriched GROUP BY ticker)"

LATEST_SNAPSHOT = _with(ENRICHED_CHAIN + [SNAPSHOT_CTE], "SELECT * FROM snapshot")

ACTIVE_CTE = """active AS (
    SELECT 'golden_cross' AS signal, ticker FROM snapshot WHERE golden_cross
    UNION ALL SELECT 'death_cross', ticker FROM snapshot WHERE death_cross
    UNION ALL SELECT 'rsi_oversold', ticker FROM snapshot WHERE rsi_oversold
    UNION ALL SELECT 'rsi_overbought', ticker FROM snapshot WHERE rsi_overbought)"""

ACTIVE_SIGNALS = _with(ENRICHED_CHAIN + [SNAPSHOT_CTE, ACTIVE_CTE], "SELECT signal, ticker FROM active")

LATEST_SIGNALS_REPORT = _with(
    ENRICHED_CHAIN + [SNAPSHOT_CTE, ACTIVE_CTE],
    "SELECT signal, string_agg(ticker, ', ' ORDER BY ticker COLLATE C) AS tickers FROM active GROUP BY signal",
)

CORE = "core AS (SELECT DISTINCT ticker FROM universe WHERE watchlist = 'core' AND ticker IS NOT NULL)"

RETURNS_PIVOT = _with(
    ENRICHED_CHAIN + [CORE],
    """SELECT Date, replace(ticker, '.SA', '') AS label, avg(daily_return) AS daily_return
    FROM enriched WHERE daily_return IS NOT NULL AND ticker IN (SELECT ticker FROM core)
    GROUP BY Date, label""",
)

RETURN_CORRELATION = _with(
    ENRICHED_CHAIN
    + [
        CORE,
        """cells AS (SELECT Date, ticker, avg(daily_return) AS r FROM enriched
            WHERE daily_return IS NOT NULL AND ticker IN (SELECT ticker FROM core) GROUP BY Date, ticker)""",
        "names AS (SELECT DISTINCT ticker FROM cells)",
        """pairs AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
                covar_samp(a.r, b.r) AS cov, stddev_samp(a.r) AS sa, stddev_samp(b.r) AS sb
            FROM cells a JOIN cells b USING (Date) GROUP BY a.ticker, b.ticker)""",
    ],
    """SELECT x.ticker AS ticker_a, y.ticker AS ticker_b,
        CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN
            CASE WHEN x.ticker = y.ticker THEN 1.0 ELSE cov / (sa * sb) END END AS correlation
    FROM names x CROSS JOIN names y
    LEFT JOIN pairs p ON p.ticker_a = x.ticker AND p.ticker_b = y.ticker""",
)

REBASE_100 = _with(
    CLEAN_CHAIN,
    f"""SELECT ticker, replace(ticker, '.SA', '') AS label, Date,
        Close / NULLIF(first_value(Close) OVER ({W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) * 100.0 AS rebased
    FROM clean WHERE Date IS NOT NULL""",
)

TICKER_LABELS = _with(CLEAN_CHAIN, "SELECT DISTINCT ticker, replace(ticker, '.SA', '') AS label FROM clean")

TRAILING_WINDOW = _with(
    CLEAN_CHAIN,
    f"""SELECT {BAR} FROM (SELECT *, max(Date) OVER (PARTITION BY ticker) AS anchor FROM clean WHERE Date IS NOT NULL)
    WHERE Date > anchor - INTERVAL 180 DAY""",
)

INDICATOR_PANEL = _with(
    ENRICHED_CHAIN,
    """SELECT Date, Close, sma_20, sma_50, bb_upper, bb_lower, rsi_14,
        CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS zone
    FROM (SELECT *, max(Date) OVER (PARTITION BY ticker) AS anchor FROM enriched WHERE ticker = '^XBR50' AND Date IS NOT NULL)
    WHERE Date > anchor - INTERVAL 180 DAY""",
)

RUN_METRICS = _with(ENRICHED_CHAIN, "SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, 22 AS columns FROM enriched")

PUBLISH_DATASET = ADD_INDICATORS
LOAD_ALL = ADD_INDICATORS
LOAD_TICKER = _with(ENRICHED_CHAIN, f"SELECT {ENRICHED_COLUMNS} FROM enriched WHERE ticker = '^XBR50'")
PUBLISH_APPEND = _with(ENRICHED_CHAIN, f"SELECT {ENRICHED_COLUMNS} FROM enriched UNION ALL SELECT {ENRICHED_COLUMNS} FROM enriched")
PUBLISH_SUMMARY_CSV = _with(
    ENRICHED_CHAIN,
    f"SELECT ticker, {', '.join(_last_valid(c) for c in SUMMARY_COLS)}, '2026-12-31T21:30:00.000000' AS updated_at FROM enriched GROUP BY ticker",
)

# ------------------------------------------------------------------ jobs

DAILY_INPUT = f"""daily_feed AS (SELECT * FROM quote_feed
    WHERE ticker IN (SELECT ticker FROM universe WHERE watchlist = 'broad' AND ticker IS NOT NULL)
      AND Date > {AS_OF} - INTERVAL 2 YEAR AND Date <= {AS_OF})"""

DAILY_MARKET_RUN = _with(
    [DAILY_INPUT] + typed_ctes("daily_feed") + [dedup_first_cte()] + clean_ctes() + enrich_ctes(),
    f"SELECT {ENRICHED_COLUMNS} FROM enriched",
)

NEWEST_DEDUP = (
    "dedup AS (SELECT * FROM typed QUALIFY row_number() OVER "
    "(PARTITION BY ticker, Date ORDER BY landed_at IS NULL, landed_at DESC, seq DESC) = 1)"
)

LANDED_FEED = "landed AS (SELECT q.*, d.landed_at FROM quote_feed q LEFT JOIN deliveries d USING (delivery_id))"

UPSERT_CLEAN_BARS = _with(
    [LANDED_FEED] + typed_ctes("landed", ", landed_at") + [NEWEST_DEDUP] + clean_ctes(),
    f"SELECT {BAR} FROM clean",
)

REFRESH_ON_ARRIVAL = _with(
    [
        LANDED_FEED,
        DAILY_INPUT.replace("daily_feed AS (SELECT * FROM quote_feed", "daily_feed AS (SELECT * FROM landed"),
    ]
    + typed_ctes("daily_feed", ", landed_at")
    + [NEWEST_DEDUP]
    + clean_ctes()
    + enrich_ctes(),
    f"SELECT {ENRICHED_COLUMNS} FROM enriched",
)

DAILY_REFRESH = _with(
    [
        LANDED_FEED,
        DAILY_INPUT.replace("daily_feed AS (SELECT * FROM quote_feed", "daily_feed AS (SELECT * FROM landed"),
        f"""touched AS (SELECT DISTINCT ticker FROM daily_feed
            WHERE landed_at > {SINCE} AND {NOT_BLANK})""",
        f"""source AS (SELECT * FROM daily_feed
            WHERE ticker IN (SELECT ticker FROM touched) OR landed_at IS NULL OR landed_at <= {SINCE})""",
    ]
    + typed_ctes("source")
    + [dedup_first_cte()]
    + clean_ctes()
    + enrich_ctes(),
    f"SELECT {ENRICHED_COLUMNS} FROM enriched",
)

STREAMING_INGEST = _with(
    typed_ctes(), "SELECT seq, delivery_id, Date, Open, High, Low, Close, Volume, ticker FROM typed"
)

STREAMING_COVERAGE = f"""
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE NOT ({NOT_BLANK})) AS blank_rows,
    count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT Date) FILTER (WHERE {NOT_BLANK}) AS bars, max(seq) AS last_seq
FROM quote_feed WHERE ticker IS NOT NULL GROUP BY ticker"""

STREAMING_LATEST_CLOSE = f"""
WITH r AS (SELECT q.*, d.landed_at FROM quote_feed q LEFT JOIN deliveries d USING (delivery_id)
    WHERE q.ticker IS NOT NULL AND q.Date IS NOT NULL
      AND NOT (q.Open IS NULL AND (q.High IS NULL OR isnan(q.High)) AND (q.Low IS NULL OR isnan(q.Low))
               AND (q.Close IS NULL OR isnan(q.Close)) AND q.Volume IS NULL))
SELECT ticker, max(Date) AS last_date,
    arg_max_null(CASE WHEN isnan(Close) THEN NULL ELSE Close END, (Date, landed_at IS NOT NULL, landed_at, seq)) AS close
FROM r GROUP BY ticker"""

REPLAY_DELIVERIES = f"""
WITH ord AS (SELECT delivery_id, row_number() OVER (ORDER BY landed_at ASC NULLS FIRST, delivery_id) AS pos FROM deliveries),
raw_rows AS (SELECT * FROM quote_feed WHERE ticker IS NOT NULL AND Date IS NOT NULL AND {NOT_BLANK}),
typed_rows AS (SELECT seq, delivery_id, Date, ticker, {TYPED_VALUES} FROM raw_rows),
r AS (SELECT t.*, o.pos FROM typed_rows t JOIN ord o USING (delivery_id)),
probe AS (SELECT DISTINCT delivery_id, pos, ticker FROM r),
known AS (
    SELECT p.delivery_id, p.ticker, r.Date, r.Open, r.High, r.Low, r.Close
    FROM probe p JOIN r ON r.ticker = p.ticker AND r.pos <= p.pos
    QUALIFY row_number() OVER (PARTITION BY p.delivery_id, p.ticker, r.Date ORDER BY r.pos DESC, r.seq DESC) = 1),
per AS (
    SELECT delivery_id, ticker, count(*) AS n, max(Date) AS last_date,
        count(Open) > 0 AND count(High) > 0 AND count(Low) > 0 AND count(Close) > 0 AS complete,
        arg_max(Close, Date) FILTER (WHERE Close IS NOT NULL) AS close
    FROM known GROUP BY delivery_id, ticker)
SELECT delivery_id, ticker, CASE WHEN complete THEN n ELSE 0 END AS bars,
    CASE WHEN complete THEN last_date END AS last_date, CASE WHEN complete THEN close END AS close
FROM per"""

# ------------------------------------------------------------------ wide download

WIDE_LONG = """wide_long AS (
    SELECT Date, ticker, s.Open AS Open, s.High AS High, s.Low AS Low, s.Close AS Close, s.Volume AS Volume
    FROM (SELECT * FROM wide_download UNPIVOT INCLUDE NULLS (s FOR ticker IN (COLUMNS(* EXCLUDE (Date))))))"""

WIDE_BARS = """wide_bars AS (
    SELECT Date, ticker AS col,
        CASE WHEN isnan(Open) THEN NULL ELSE Open END AS Open,
        CASE WHEN isnan(High) THEN NULL ELSE High END AS High,
        CASE WHEN isnan(Low) THEN NULL ELSE Low END AS Low,
        CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close,
        CASE WHEN isnan(Volume) THEN NULL ELSE Volume END AS Volume
    FROM wide_long
    WHERE NOT ((Open IS NULL OR isnan(Open)) AND (High IS NULL OR isnan(High)) AND (Low IS NULL OR isnan(Low))
               AND (Close IS NULL OR isnan(Close)) AND (Volume IS NULL OR isnan(Volume))))"""

CORE_COLUMNS = """core_cols AS (
    SELECT DISTINCT ticker, regexp_replace(lower(ticker), '[^a-z0-9]', '_', 'g') AS col
    FROM universe WHERE watchlist = 'core' AND ticker IS NOT NULL)"""

WIDE_TO_LONG = _with([WIDE_LONG], "SELECT Date, ticker, Open, High, Low, Close, Volume FROM wide_long")

FETCH_WIDE_DOWNLOAD = _with(
    [WIDE_LONG, WIDE_BARS, CORE_COLUMNS],
    "SELECT b.Date, b.Open, b.High, b.Low, b.Close, b.Volume, c.ticker FROM wide_bars b JOIN core_cols c ON b.col = c.col",
)

WIDE_DOWNLOAD_COVERAGE = _with(
    [
        WIDE_LONG,
        WIDE_BARS,
        CORE_COLUMNS,
        "present AS (SELECT DISTINCT ticker AS col FROM wide_long)",
        "counts AS (SELECT col, count(*) AS n FROM wide_bars GROUP BY col)",
    ],
    """SELECT c.ticker, COALESCE(n, 0) AS rows,
        CASE WHEN n > 0 THEN 'ok' WHEN p.col IS NOT NULL THEN 'empty' ELSE 'missing' END AS status
    FROM core_cols c LEFT JOIN present p ON p.col = c.col LEFT JOIN counts k ON k.col = c.col""",
)

# ------------------------------------------------------------------ landed CSV lines

CSV_FIELD_RE = r',("(?:[^"]|"")*"|[^,]*)'
_UNQUOTE = "CASE WHEN x LIKE '\"%\"' AND length(x) >= 2 THEN replace(x[2:-2], '\"\"', '\"') ELSE x END"


def _csv_fields(text: str) -> str:
    # Each field is preceded by a comma once one is put in front of the line.
    return f"list_transform(regexp_extract_all(',' || {text}, '{CSV_FIELD_RE}', 1), lambda x: {_UNQUOTE})"


def _csv_field(name: str) -> str:
    pos = f"list_position(names, '{name}')"
    return f"nullif(CASE WHEN {pos} > 0 THEN fields[{pos}] END, '')"


# The header line without a leading byte-order mark.
_HEADER_TEXT = "regexp_replace(htext, '^\ufeff', '')"

_CSV_HAS_ALL = " AND ".join(f"list_contains(names, '{n}')" for n in ["Date", "Open", "High", "Low", "Close", "Volume", "ticker"])

CSV_CLASSIFIED = [
    "csv_lines AS (SELECT delivery_id, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM landed_csv)",
    "csv_header AS (SELECT delivery_id, arg_min(text, line_no) AS htext, min(line_no) AS hno FROM csv_lines GROUP BY delivery_id)",
    f"csv_names AS (SELECT delivery_id, hno, {_csv_fields(_HEADER_TEXT)} AS names FROM csv_header)",
    """csv_body AS (SELECT l.delivery_id, l.line_no, l.line, l.text, h.names FROM csv_lines l JOIN csv_names h USING (delivery_id)
        WHERE l.line_no <> h.hno AND l.text <> '')""",
    f"csv_fields AS (SELECT *, {_csv_fields('text')} AS fields FROM csv_body)",
    f"csv_dated AS (SELECT *, {_csv_field('Date')} AS date_text FROM csv_fields)",
    f"""csv_classified AS (SELECT *,
        CASE WHEN NOT ({_CSV_HAS_ALL}) THEN 'header'
             WHEN len(fields) <> len(names) THEN 'field_count'
             WHEN date_text IS NULL OR NOT regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  OR try_strptime(date_text, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
        FROM csv_dated)""",
    f"""csv_rows AS (SELECT delivery_id, line_no, CAST(try_strptime(date_text, '%Y-%m-%d') AS TIMESTAMP) AS Date,
        {_csv_field('Open')} AS Open, {_csv_field('High')} AS High, {_csv_field('Low')} AS Low,
        {_csv_field('Close')} AS Close, {_csv_field('Volume')} AS Volume, {_csv_field('ticker')} AS ticker
        FROM csv_classified WHERE reason IS NULL)""",
]

INGEST_LANDED_CSV = _with(CSV_CLASSIFIED, "SELECT * FROM csv_rows")

CSV_QUARANTINE = _with(CSV_CLASSIFIED, "SELECT delivery_id, line_no, reason, line FROM csv_classified WHERE reason IS NOT NULL")


def _csv_number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


UNION_FEEDS = _with(
    CSV_CLASSIFIED,
    f"""SELECT delivery_id, seq, CAST(NULL AS INTEGER) AS line_no, Date, Open, High, Low, Close, Volume, ticker, adj_close
        FROM quote_feed
    UNION ALL
    SELECT delivery_id, CAST(NULL AS BIGINT), line_no, Date, Open, {_csv_number('High')}, {_csv_number('Low')},
        {_csv_number('Close')}, Volume, ticker, CAST(NULL AS DOUBLE) FROM csv_rows""",
)


CLEAN_STEPS = [*typed_ctes(), dedup_first_cte(), *clean_ctes()]

WEEKLY_MARKET_RUN = _with(
    [
        *CLEAN_STEPS,
        """counted AS (SELECT *, date_trunc('week', Date) AS week FROM clean WHERE Date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ticker, CAST(Date AS DATE) ORDER BY Date) = 1)""",
        """weekly AS (SELECT CAST(week AS TIMESTAMP) AS Date, arg_min(Open, Date) AS Open, max(High) AS High, min(Low) AS Low,
            arg_max(Close, Date) AS Close, CAST(sum(Volume) AS BIGINT) AS Volume, ticker FROM counted GROUP BY ticker, week)""",
        *enrich_ctes("weekly"),
    ],
    f"SELECT {ENRICHED_COLUMNS} FROM enriched",
)

BAR_RULE_VIOLATIONS = _with(
    [*CLEAN_STEPS, "b AS (SELECT *, count(*) OVER (PARTITION BY ticker, CAST(Date AS DATE)) AS n FROM clean)"],
    " UNION ALL ".join(
        f"SELECT ticker, Date, '{name}' AS rule FROM b WHERE {rule}"
        for name, rule in {
            "high_below_low": "High < Low",
            "open_outside_range": "Open NOT BETWEEN Low AND High",
            "close_outside_range": "Close NOT BETWEEN Low AND High",
            "price_not_positive": "Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0",
            "negative_volume": "Volume < 0",
            "no_date": "Date IS NULL",
            "weekend": "isodow(Date) > 5",
            "repeated_day": "Date IS NOT NULL AND n > 1",
        }.items()
    ),
)

# Every ticker against every trading day between its first and last bar.
BACKFILL_REQUESTS = _with(
    [
        *CLEAN_STEPS,
        "held AS (SELECT DISTINCT ticker, CAST(Date AS DATE) AS day FROM clean WHERE Date IS NOT NULL)",
        "trading AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM held WHERE isodow(day) < 6))",
        "span AS (SELECT ticker, min(day) AS first, max(day) AS last FROM held GROUP BY ticker)",
        """missing AS (SELECT ticker, day, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run
            FROM span JOIN trading ON day > first AND day < last ANTI JOIN held USING (ticker, day))""",
    ],
    "SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days FROM missing GROUP BY ticker, run",
)


SIGNAL_BACKTEST = _with(
    [
        *ENRICHED_CHAIN,
        f"""ahead AS (SELECT *, lead(Close, 5) OVER ({W}) AS c5, lead(Close, 20) OVER ({W}) AS c20 FROM enriched WHERE Date IS NOT NULL)""",
        """returns AS (SELECT *, unnest([5, 20]) AS horizon, (unnest([c5, c20]) / NULLIF(Close, 0.0) - 1) * 100 AS r FROM ahead)""",
        """signals AS (
            SELECT 'any_bar' AS signal, horizon, r FROM returns
            UNION ALL SELECT 'golden_cross', horizon, CASE WHEN golden_cross THEN r END FROM returns
            UNION ALL SELECT 'death_cross', horizon, CASE WHEN death_cross THEN r END FROM returns
            UNION ALL SELECT 'rsi_oversold', horizon, CASE WHEN rsi_oversold THEN r END FROM returns
            UNION ALL SELECT 'rsi_overbought', horizon, CASE WHEN rsi_overbought THEN r END FROM returns)""",
    ],
    """SELECT signal, horizon, count(r) AS events, avg(r) AS mean_return, median(r) AS median_return,
        avg(CAST(r > 0 AS DOUBLE)) AS win_rate FROM signals GROUP BY signal, horizon""",
)


def _crosses(name: str, condition: str) -> str:
    """The crosses of a store of the landed rows that meet a condition."""
    chain = _with(
        [LANDED_FEED, f"part AS (SELECT * FROM landed WHERE {condition})", *typed_ctes("part", ", landed_at"), NEWEST_DEDUP, *clean_ctes(), *enrich_ctes()],
        """SELECT ticker, Date, 'golden_cross' AS signal, Close FROM enriched WHERE golden_cross AND Date IS NOT NULL
        UNION ALL SELECT ticker, Date, 'death_cross', Close FROM enriched WHERE death_cross AND Date IS NOT NULL""",
    )
    return f"{name} AS ({chain})"


CROSS_ALERTS = _with(
    [_crosses("before", f"landed_at IS NULL OR landed_at <= {SINCE}"), _crosses("after", "true")],
    """SELECT ticker, Date, signal, 'new' AS change, Close FROM after ANTI JOIN before USING (ticker, Date, signal)
    UNION ALL SELECT ticker, Date, signal, 'withdrawn', Close FROM before ANTI JOIN after USING (ticker, Date, signal)""",
)

LANDING_ZONE_RUN = _with(
    [
        f"stacked AS ({UNION_FEEDS})",
        *typed_ctes("stacked", ", line_no"),
        """winners AS (SELECT typed.* FROM typed LEFT JOIN deliveries USING (delivery_id) QUALIFY row_number() OVER (PARTITION BY ticker, Date
            ORDER BY landed_at DESC NULLS LAST, line_no IS NOT NULL DESC, COALESCE(seq, delivery_id) DESC, line_no DESC) = 1)""",
        *clean_ctes("winners"),
        *enrich_ctes(),
    ],
    f"SELECT {', '.join('e.' + name for name in ENRICHED_COLUMNS.split(', '))}, w.delivery_id"
    " FROM enriched e JOIN winners w ON e.ticker = w.ticker AND e.Date IS NOT DISTINCT FROM w.Date",
)


RETRACT_DELIVERIES = _with(
    [
        LANDED_FEED,
        """part AS (SELECT * FROM landed WHERE landed_at IS NULL
            OR landed_at < TIMESTAMP '2026-11-01 00:00:00' OR landed_at >= TIMESTAMP '2026-12-01 00:00:00')""",
        *typed_ctes("part", ", landed_at"),
        NEWEST_DEDUP,
        *clean_ctes(),
    ],
    f"SELECT {BAR} FROM clean",
)

_KNOWN_VALUES = "{'o': Open, 'h': High, 'l': Low, 'c': Close, 'v': Volume}"
BAR_VERSIONS = _with(
    [
        LANDED_FEED,
        *typed_ctes("landed", ", landed_at"),
        """counted AS (SELECT * FROM typed WHERE Date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ticker, Date, landed_at ORDER BY seq DESC) = 1)""",
        f"""changed AS (SELECT * FROM counted WINDOW bar AS (PARTITION BY ticker, Date ORDER BY landed_at NULLS FIRST)
            QUALIFY row_number() OVER bar = 1 OR lag({_KNOWN_VALUES}) OVER bar IS DISTINCT FROM {_KNOWN_VALUES})""",
    ],
    """SELECT ticker, Date, row_number() OVER bar AS version, delivery_id, Open, High, Low, Close, Volume, landed_at AS known_from,
        lead(landed_at) OVER bar AS known_to FROM changed WINDOW bar AS (PARTITION BY ticker, Date ORDER BY landed_at NULLS FIRST)""",
)

VENDOR_RECONCILIATION = _with(
    [
        f"stacked AS ({UNION_FEEDS})",
        *typed_ctes("stacked", f", line_no, regexp_full_match(Volume, '{DECIMAL_RE}') AS counted"),
        """winners AS (SELECT typed.*, source, CAST(Date AS DATE) AS day FROM typed JOIN deliveries USING (delivery_id) WHERE Date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY source, ticker, CAST(Date AS DATE)
            ORDER BY landed_at DESC NULLS LAST, line_no IS NOT NULL DESC, COALESCE(seq, delivery_id) DESC, line_no DESC) = 1)""",
        "quotes AS (SELECT ticker, day, source, 'Volume' AS field, CAST(Volume AS DOUBLE) AS value FROM winners WHERE counted"
        + "".join(f" UNION ALL SELECT ticker, day, source, '{name}', {name} FROM winners" for name in ("Open", "High", "Low", "Close"))
        + ")",
    ],
    """SELECT a.ticker, a.day, a.field, a.source, b.source, a.value, b.value
    FROM quotes a JOIN quotes b ON a.ticker = b.ticker AND a.day = b.day AND a.field = b.field AND a.source < b.source
    WHERE a.value <> b.value AND (a.field = 'Volume'
        OR abs(a.value - b.value) > 0.005 AND abs(a.value - b.value) > 1e-7 * greatest(abs(a.value), abs(b.value)))""",
)


def _daily_run_of(number: int, day: str) -> str:
    return f"run{number} AS ({DAILY_MARKET_RUN.replace(AS_OF, f"TIMESTAMP '{day} 00:00:00'")})"


COMPACT_DATASET = _with(
    [_daily_run_of(n, day) for n, day in enumerate(("2026-06-30", "2026-09-30", "2026-12-31"))],
    """SELECT * FROM run2 UNION ALL SELECT * FROM run1 ANTI JOIN run2 USING (ticker, Date)
    UNION ALL SELECT * FROM run0 ANTI JOIN run1 USING (ticker, Date) ANTI JOIN run2 USING (ticker, Date)""",
)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the landed tables."""
    return {
        "validate_columns": VALIDATE_COLUMNS,
        "lookback_period": LOOKBACK_PERIOD,
        "select_universe": SELECT_UNIVERSE,
        "drop_empty_bars": DROP_EMPTY_BARS,
        "coerce_types": COERCE_TYPES,
        "adjust_prices": ADJUST_PRICES,
        "ingest_coverage": INGEST_COVERAGE,
        "dedup_bars": DEDUP_BARS,
        "fill_prices": FILL_PRICES,
        "drop_unfillable": DROP_UNFILLABLE,
        "clean_bars": CLEAN_BARS,
        "sort_bars": SORT_BARS,
        "flag_jumps": FLAG_JUMPS,
        "jump_audit": JUMP_AUDIT,
        "weekly_market_run": WEEKLY_MARKET_RUN,
        "bar_rule_violations": BAR_RULE_VIOLATIONS,
        "backfill_requests": BACKFILL_REQUESTS,
        "jump_causes": JUMP_CAUSES,
        "stale_tickers": STALE_TICKERS,
        "unfillable_tickers": UNFILLABLE_TICKERS,
        "cleaning_report": CLEANING_REPORT,
        "conflicting_redeliveries": CONFLICTING_REDELIVERIES,
        "coercion_audit": COERCION_AUDIT,
        "late_arrivals": LATE_ARRIVALS,
        "delivery_profile": DELIVERY_PROFILE,
        "add_indicators": ADD_INDICATORS,
        "sma": SMA,
        "rsi": RSI,
        "bollinger_bands": BOLLINGER_BANDS,
        "bollinger_pct": BOLLINGER_PCT,
        "daily_return": DAILY_RETURN,
        "cumulative_return": CUMULATIVE_RETURN,
        "volume_sma": VOLUME_SMA,
        "volume_ratio": VOLUME_RATIO,
        "golden_cross": GOLDEN_CROSS,
        "death_cross": DEATH_CROSS,
        "rsi_flags": RSI_FLAGS,
        "adjusted_indicators": ADJUSTED_INDICATORS,
        "signal_events": SIGNAL_EVENTS,
        "abnormal_volume_days": ABNORMAL_VOLUME_DAYS,
        "ticker_summary": TICKER_SUMMARY,
        "latest_snapshot": LATEST_SNAPSHOT,
        "active_signals": ACTIVE_SIGNALS,
        "latest_signals_report": LATEST_SIGNALS_REPORT,
        "returns_pivot": RETURNS_PIVOT,
        "return_correlation": RETURN_CORRELATION,
        "rebase_100": REBASE_100,
        "ticker_labels": TICKER_LABELS,
        "trailing_window": TRAILING_WINDOW,
        "indicator_panel": INDICATOR_PANEL,
        "publish_dataset": PUBLISH_DATASET,
        "load_all": LOAD_ALL,
        "load_ticker": LOAD_TICKER,
        "publish_append": PUBLISH_APPEND,
        "publish_summary_csv": PUBLISH_SUMMARY_CSV,
        "signal_backtest": SIGNAL_BACKTEST,
        "landing_zone_run": LANDING_ZONE_RUN,
        "vendor_reconciliation": VENDOR_RECONCILIATION,
        "refresh_on_arrival": REFRESH_ON_ARRIVAL,
        "streaming_ingest": STREAMING_INGEST,
        "streaming_coverage": STREAMING_COVERAGE,
        "streaming_latest_close": STREAMING_LATEST_CLOSE,
        "wide_to_long": WIDE_TO_LONG,
        "fetch_wide_download": FETCH_WIDE_DOWNLOAD,
        "wide_download_coverage": WIDE_DOWNLOAD_COVERAGE,
        "ingest_landed_csv": INGEST_LANDED_CSV,
        "csv_quarantine": CSV_QUARANTINE,
        "union_feeds": UNION_FEEDS,
    }
