-- Rows appended per UTC load day to each raw table, with rows re-appending an already loaded bar.
WITH loads AS (
    SELECT 'raw_daily_prices' AS source_table, upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        date, ingested_at FROM raw_daily_prices
    UNION ALL
    SELECT 'raw_benchmark_prices', upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), date, ingested_at
    FROM raw_benchmark_prices
), marked AS (
    SELECT *, ingested_at > min(ingested_at) OVER (PARTITION BY source_table, ticker, date) AS reload FROM loads
)
SELECT source_table, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, count(*) AS row_count,
    count(DISTINCT ticker) AS tickers, min(date) AS min_bar_date, max(date) AS max_bar_date,
    count(*) FILTER (WHERE reload) AS reloaded_rows
FROM marked GROUP BY 1, 2
