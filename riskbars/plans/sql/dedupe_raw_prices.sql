-- One valid stock bar per (ticker, date): latest load, then greater close, volume, name.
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
)
SELECT * FROM bars
