-- Weekly and monthly candles of deduplicated stock bars.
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
), dealt AS (
    SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM bars
    UNION ALL
    SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM bars
), candles AS (
    SELECT ticker, period, period_start,
        arg_min(open_price, date) AS open_price,
        max(greatest(open_price, close_price, if(high_price > 0, high_price, NULL), if(low_price > 0, low_price, NULL))) AS high_price,
        min(least(open_price, close_price, if(high_price > 0, high_price, NULL), if(low_price > 0, low_price, NULL))) AS low_price,
        arg_max(close_price, date) AS close_price,
        CAST(sum(volume) AS BIGINT) AS volume,
        count(*) AS bars
    FROM dealt GROUP BY ALL
), units AS (
    SELECT *, CAST(before * 1000000000 AS HUGEINT) AS b, CAST((close_price - before) * 1000000000 AS HUGEINT) AS a
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker, period ORDER BY period_start) AS before FROM candles)
)
SELECT ticker, period, period_start, open_price, high_price, low_price, close_price, volume, bars,
    CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS return_pct
FROM units
