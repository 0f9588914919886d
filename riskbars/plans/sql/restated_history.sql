-- Staged stock bars loaded with two or more distinct closes: earliest and latest loaded close
-- and the change between them (percentage at 4 places in integer units of 1e-9).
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
), per AS (
    SELECT ticker, date, count(DISTINCT close_price) AS closes,
        arg_min(close_price, (ingested_at, close_price)) AS earliest_close,
        arg_max(close_price, (ingested_at, close_price)) AS latest_close
    FROM clean GROUP BY ticker, date HAVING count(DISTINCT close_price) >= 2
), units AS (
    SELECT *, CAST((latest_close - earliest_close) * 1000000000 AS HUGEINT) AS a,
        CAST(earliest_close * 1000000000 AS HUGEINT) AS b FROM per
)
SELECT ticker, date, earliest_close, latest_close,
    CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
         * 0.0001 AS DECIMAL(20, 4)) AS change_pct
FROM units
