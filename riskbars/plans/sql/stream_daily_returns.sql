-- Daily returns over the valid streamed stock bars (see stream_feed_to_prices).
WITH dated AS (
    SELECT f.*, u.name, u.asset_class, CAST(timezone(u.exchange_tz, f."Date") AS DATE) AS local_date
    FROM feed_bars f JOIN universe u ON u.ticker = f.ticker
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, local_date ORDER BY fetched_at DESC, fetch_id DESC) AS pick,
        count(*) OVER (PARTITION BY ticker, local_date) AS deliveries,
        min(fetched_at) OVER (PARTITION BY ticker, local_date) AS first_fetched_at
    FROM dated
), staged AS (
    SELECT local_date AS date, ticker, name, asset_class, "Open" AS open, "High" AS high, "Low" AS low,
        "Close" AS close, "Volume" AS volume, deliveries, fetched_at, first_fetched_at
    FROM picked WHERE pick = 1
), streamed AS (
    SELECT date, ticker, name AS company_name, open, high, low, close, volume, fetched_at AS ingested_at
    FROM staged WHERE asset_class = 'stock'
), clean AS (
    SELECT
        date,
        upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        regexp_replace(company_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS company_name,
        CAST(CAST(open AS VARCHAR) AS DECIMAL(20, 9)) AS open_price,
        CAST(CAST(high AS VARCHAR) AS DECIMAL(20, 9)) AS high_price,
        CAST(CAST(low AS VARCHAR) AS DECIMAL(20, 9)) AS low_price,
        CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 9)) AS close_price,
        volume,
        ingested_at
    FROM streamed
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND open > 0 AND close > 0
), bars AS (
    SELECT * FROM clean
), lagged AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY date) AS prev_close_price FROM bars
), units AS (
    SELECT *,
        CAST((close_price - prev_close_price) * 1000000000 AS HUGEINT) AS a,
        CAST(prev_close_price * 1000000000 AS HUGEINT) AS b
    FROM lagged WHERE prev_close_price IS NOT NULL
), returns AS (
    SELECT date, ticker, company_name, open_price, high_price, low_price, close_price, volume,
        prev_close_price,
        CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS daily_return_pct,
        round(ln(CAST(close_price AS DOUBLE) / CAST(prev_close_price AS DOUBLE)) * 100, 4) AS log_return_pct
    FROM units
)
SELECT * FROM returns
