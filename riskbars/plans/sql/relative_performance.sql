-- Each stock's level against the main index's, both 100 on the stock's first bar with an index close.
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
), index_clean AS (
    SELECT
        date,
        upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        regexp_replace(index_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS index_name,
        CAST(CASE WHEN isfinite(open) THEN CAST(open AS VARCHAR) END AS DECIMAL(20, 9)) AS open_price,
        CAST(CASE WHEN isfinite(high) THEN CAST(high AS VARCHAR) END AS DECIMAL(20, 9)) AS high_price,
        CAST(CASE WHEN isfinite(low) THEN CAST(low AS VARCHAR) END AS DECIMAL(20, 9)) AS low_price,
        CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 9)) AS close_price,
        volume,
        ingested_at
    FROM raw_benchmark_prices
    WHERE isfinite(close) AND close > 0
), index_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC, close_price DESC, volume DESC NULLS LAST,
                 index_name DESC NULLS LAST, open_price DESC, high_price DESC, low_price DESC) AS pick
    FROM index_clean
), index_bars AS (
    SELECT date, ticker, index_name, open_price, high_price, low_price, close_price, volume, ingested_at
    FROM index_ranked WHERE pick = 1
), paired AS (
    SELECT b.ticker, b.date, b.close_price, i.date AS index_date, i.close_price AS index_close
    FROM bars b ASOF JOIN (SELECT * FROM index_bars WHERE ticker = '^ALPX') i ON b.date >= i.date
), units AS (
    SELECT *,
        CAST(close_price * 1000000000 AS HUGEINT) AS s, CAST(first(close_price) OVER w * 1000000000 AS HUGEINT) AS s0,
        CAST(index_close * 1000000000 AS HUGEINT) AS x, CAST(first(index_close) OVER w * 1000000000 AS HUGEINT) AS x0
    FROM paired WINDOW w AS (PARTITION BY ticker ORDER BY date)
), levels AS (
    SELECT ticker, date, index_date,
        CAST(CAST(sign(s) * (((2 * abs(s) * 1000000000 + s0) // (2 * s0) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS stock_level,
        CAST(CAST(sign(x) * (((2 * abs(x) * 1000000000 + x0) // (2 * x0) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS index_level
    FROM units
), level_units AS (
    SELECT *, CAST(stock_level * 10000 AS HUGEINT) AS a, CAST(index_level * 10000 AS HUGEINT) AS b FROM levels
)
SELECT ticker, date, index_date, stock_level, index_level,
    CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS relative_level
FROM level_units
