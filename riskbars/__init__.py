"""riskbars: market risk and performance analytics on daily price bars, built on Spark.

The package turns landed vendor deliveries of open/high/low/close/volume bars into
append-only raw tables, cleans and deduplicates them, and derives returns, rolling
volatility, moving averages, crossovers, drawdowns, index-rebased series and
per-instrument summaries.  Every operator is a ``DataFrame -> DataFrame``
transformation made of Spark's own column functions, so one plan serves twenty
instruments or millions.

Layout:

* ``functions``  column expressions (text clean-up, decimal percentages, dates)
* ``sources``    table readers under fixed schemas and the table sinks
* ``operators``  cleaning, returns, rolling windows, signals, benchmarks,
                 summaries, feed staging, loads, data-quality checks, audits, reports
* ``plans``      the two marts and the named jobs that run over a table folder
* ``streaming``  Structured Streaming versions of the load and the metrics
"""

__version__ = "0.1.0"
