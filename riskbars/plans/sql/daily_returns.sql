-- Daily simple and log returns of deduplicated stock bars, without each ticker's first bar.
-- Percentages in integer units of 1e-9: the quotient rounded to 9 places, times 100, to 4 places.
WITH clean AS (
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
    FROM raw_daily_prices
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND open > 0 AND close > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC, close_price DESC, volume DESC NULLS LAST,
                 company_name DESC NULLS LAST, open_price DESC, high_price DESC, low_price DESC) AS pick
    FROM clean
), bars AS (
    SELECT date, ticker, company_name, open_price, high_price, low_price, close_price, volume, ingested_at
    FROM ranked WHERE pick = 1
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
