"""Previous close, simple and log daily returns per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskbars.functions import pct, round_half_up

DAILY_RETURN_COLUMNS = [
    "date", "ticker", "company_name", "open_price", "high_price", "low_price", "close_price",
    "volume", "prev_close_price", "daily_return_pct", "log_return_pct",
]


def series_window() -> WindowSpec:
    """Rows of one ticker in date order; every window operator shares this spec,
    so the whole chain needs one exchange by ticker and one sort."""
    return Window.partitionBy("ticker").orderBy("date")


def trailing(rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` earlier rows of the same ticker."""
    return series_window().rowsBetween(-(rows - 1), Window.currentRow)


def with_returns(bars: DataFrame, keep_first_close: bool = False) -> DataFrame:
    """Add ``prev_close_price``, ``daily_return_pct`` and ``log_return_pct``, then drop each
    ticker's first bar (it has no previous close).

    With ``keep_first_close`` the close of the ticker's first bar is kept as
    ``first_close_price`` (for rebasing), computed in the same window pass.
    """
    w = series_window()
    cols = {"prev_close_price": F.lag("close_price").over(w)}
    if keep_first_close:
        cols["first_close_price"] = F.first("close_price").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.col("prev_close_price")
    close = F.col("close_price")
    return (bars.withColumns(cols)
            .where(prev.isNotNull())
            .withColumns({
                "daily_return_pct": pct(close - prev, prev, 4),
                "log_return_pct": round_half_up(
                    F.log(F.try_divide(close.cast("double"), prev.cast("double"))) * 100.0, 4),
            }))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Daily returns of deduplicated stock bars, without each ticker's first bar."""
    return with_returns(bars).select(*DAILY_RETURN_COLUMNS)
