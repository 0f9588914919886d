-- Bars whose volume and range exceed twice their mean over the 30 bars before.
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
), units AS (
    SELECT *, CAST((high_price - low_price) * 1000000000 AS HUGEINT) AS a, CAST(close_price * 1000000000 AS HUGEINT) AS b FROM bars
), ranges AS (
    SELECT ticker, date, volume, CASE WHEN low_price > 0 AND high_price >= low_price THEN
        CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) END AS range_pct
    FROM units
), usual AS (
    SELECT *, count(*) OVER before AS earlier,
        CAST(sum(volume) OVER before AS DOUBLE) / count(volume) OVER before AS usual_volume,
        CAST(sum(range_pct) OVER before AS DOUBLE) / count(range_pct) OVER before AS usual_range_pct
    FROM ranges
    WINDOW before AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, date, volume, usual_volume, range_pct, usual_range_pct
FROM usual
WHERE earlier = 30 AND volume > 2 * usual_volume AND range_pct > 2 * usual_range_pct
