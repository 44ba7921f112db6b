"""Column names and default parameters shared by all operators."""

import dataclasses

# The seven columns of a bar, in the fixed order every clean table uses.
BAR_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume", "ticker"]
PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
OHLCV_COLUMNS = ["Open", "High", "Low", "Close", "Volume"]

# Indicator parameters (window lengths count rows, not days).
RSI_WINDOW = 14
SMA_SHORT = 20
SMA_LONG = 50
BOLLINGER_WINDOW = 20
BOLLINGER_WIDTH = 2.0
VOLUME_WINDOW = 20

# Signal and quality thresholds.
RSI_OVERSOLD = 30.0
RSI_OVERBOUGHT = 70.0
JUMP_THRESHOLD = 0.50
ABNORMAL_VOLUME_RATIO = 1.5

# History and report windows.
DEFAULT_PERIOD = "2y"
DEFAULT_AS_OF = "2026-12-31 00:00:00"
TRAILING_DAYS = 180

# The exchange suffix dropped from display labels.
EXCHANGE_SUFFIX = ".SA"

# The four signal flags, in report order.
SIGNAL_COLUMNS = ["golden_cross", "death_cross", "rsi_oversold", "rsi_overbought"]


def indicator_columns(sma_short: int = SMA_SHORT, sma_long: int = SMA_LONG, rsi_window: int = RSI_WINDOW) -> list[str]:
    """Names of the fifteen indicator and signal columns, in output order."""
    return [
        f"sma_{sma_short}",
        f"sma_{sma_long}",
        f"rsi_{rsi_window}",
        "bb_upper",
        "bb_mid",
        "bb_lower",
        "bb_pct",
        "daily_return",
        "cumulative_return",
        "volume_sma_20",
        "volume_ratio",
        "golden_cross",
        "death_cross",
        "rsi_oversold",
        "rsi_overbought",
    ]


ENRICHED_COLUMNS = BAR_COLUMNS + indicator_columns()


@dataclasses.dataclass(frozen=True)
class Windows:
    """The indicator windows of a run, in rows. Column names follow them, as in sma_20."""

    sma_short: int = SMA_SHORT
    sma_long: int = SMA_LONG
    rsi_window: int = RSI_WINDOW
    bb_window: int = BOLLINGER_WINDOW

    @property
    def enriched_columns(self) -> list[str]:
        """The columns of the published dataset."""
        return BAR_COLUMNS + indicator_columns(self.sma_short, self.sma_long, self.rsi_window)

    @property
    def summary_columns(self) -> list[str]:
        """The columns whose latest values the summary gives."""
        averages = [f"rsi_{self.rsi_window}", f"sma_{self.sma_short}", f"sma_{self.sma_long}"]
        return ["Close", "daily_return", "cumulative_return", "Volume", "volume_ratio", *averages, "golden_cross", "death_cross"]
