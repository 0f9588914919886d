-- Closes of ^ALPX and ^NMX5 side by side on every date with any staged index bar.
WITH clean AS (
    SELECT
        date,
        upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        regexp_replace(index_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS index_name,
        CASE WHEN isfinite(open) THEN CAST(CAST(open AS VARCHAR) AS DECIMAL(20, 9)) END AS open_price,
        CASE WHEN isfinite(high) THEN CAST(CAST(high AS VARCHAR) AS DECIMAL(20, 9)) END AS high_price,
        CASE WHEN isfinite(low) THEN CAST(CAST(low AS VARCHAR) AS DECIMAL(20, 9)) END AS low_price,
        CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 9)) AS close_price,
        volume,
        ingested_at
    FROM raw_benchmark_prices
    WHERE isfinite(close) AND close > 0
)
SELECT date,
    max(CASE WHEN ticker = '^ALPX' THEN close_price END) AS main_index_close,
    max(CASE WHEN ticker = '^NMX5' THEN close_price END) AS us_index_close
FROM clean GROUP BY date
