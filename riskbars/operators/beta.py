"""Rolling beta and correlation of stock returns against a market index.

For each stock, the daily log returns on the dates where the index also has a
return are paired with the index's; over the last ``window`` such pairs

    beta = cov(stock, index) / var(index),  correlation = cov / (sd_stock * sd_index).

Both log returns are 4-place values, so the co-moments are exact integer running
sums (units of 0.0001) and only the final division and square root are in double.
The index side is one row per trading date, bounded by the calendar, and is
joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbars.functions import round_half_up
from riskbars.operators.returns import with_returns
from riskbars.operators.rolling import lagged, running

BETA_COLUMNS = ["date", "ticker", "log_return_pct", "index_log_return_pct", "beta_60d", "correlation_60d"]


def index_log_returns(index_bars: DataFrame, ticker: str) -> DataFrame:
    """(date, index_log_return_pct) of one index from its deduplicated bars."""
    one = index_bars.where(F.col("ticker") == ticker).select("date", "ticker", "close_price")
    return with_returns(one).select("date", F.col("log_return_pct").alias("index_log_return_pct"))


def rolling_beta(bars: DataFrame, index_bars: DataFrame, index_ticker: str = "^ALPX",
                 window: int = 60) -> DataFrame:
    """Per stock and paired date: both log returns, ``beta_{window}d`` and
    ``correlation_{window}d`` (4 places; NULL with fewer than 2 pairs or no variance)."""
    # One row a calendar day.
    market = F.broadcast(index_log_returns(index_bars, index_ticker))
    pairs = (with_returns(bars).select("date", "ticker", "log_return_pct")
             .join(market, "date")
             .withColumns({
                 "_x": F.round(F.col("log_return_pct") * 10000.0).cast("bigint"),
                 "_y": F.round(F.col("index_log_return_pct") * 10000.0).cast("bigint"),
             }))
    sums = {name: running(expr) for name, expr in {
        "_n": F.count(F.lit(1)), "_sx": F.sum("_x"), "_sy": F.sum("_y"),
        "_sxx": F.sum(F.col("_x") * F.col("_x")), "_syy": F.sum(F.col("_y") * F.col("_y")),
        "_sxy": F.sum(F.col("_x") * F.col("_y")),
    }.items()}
    pairs = pairs.withColumns(sums)

    def win(name: str):
        return F.col(name) - lagged(name, window, 0)

    n, sx, sy, sxx, syy, sxy = (win(c) for c in ("_n", "_sx", "_sy", "_sxx", "_syy", "_sxy"))
    cov = (n * sxy - sx * sy).cast("double")
    var_x = (n * sxx - sx * sx).cast("double")
    var_y = (n * syy - sy * sy).cast("double")
    beta = F.when((n >= 2) & (var_y > 0), round_half_up(cov / var_y, 4))
    corr = F.when((n >= 2) & (var_x > 0) & (var_y > 0), round_half_up(cov / F.sqrt(var_x * var_y), 4))
    out = pairs.withColumns({f"beta_{window}d": beta, f"correlation_{window}d": corr})
    return out.select("date", "ticker", "log_return_pct", "index_log_return_pct",
                      f"beta_{window}d", f"correlation_{window}d")
