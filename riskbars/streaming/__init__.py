"""Structured Streaming jobs that keep the stock price table and its metrics current
as vendor deliveries land."""

from riskbars.streaming.bars import (
    BarStreamTargets, read_feed_stream, read_month_table, run_bar_stream, upsert_from_dates, upsert_prices,
)

__all__ = ["BarStreamTargets", "read_feed_stream", "read_month_table", "run_bar_stream",
           "upsert_from_dates", "upsert_prices"]
