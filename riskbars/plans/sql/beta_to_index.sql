-- Rolling 60-row beta and correlation of each stock's daily log returns against ^ALPX's, over the
-- dates where both have a return; co-moments as exact integers in units of 0.0001.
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
, i_clean AS (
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
), i_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC, close_price DESC, volume DESC NULLS LAST,
                 index_name DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS pick
    FROM i_clean
), i_bars AS (
    SELECT date, ticker, index_name, open_price, high_price, low_price, close_price, volume, ingested_at
    FROM i_ranked WHERE pick = 1
), i_lagged AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY date) AS prev_close_price FROM i_bars
), i_units AS (
    SELECT *,
        CAST((close_price - prev_close_price) * 1000000000 AS HUGEINT) AS a,
        CAST(prev_close_price * 1000000000 AS HUGEINT) AS b
    FROM i_lagged WHERE prev_close_price IS NOT NULL
), i_returns AS (
    SELECT date, ticker, index_name, open_price, high_price, low_price, close_price, volume,
        prev_close_price,
        CAST(CAST(sign(a) * (((2 * abs(a) * 1000000000 + b) // (2 * b) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS daily_return_pct,
        round(ln(CAST(close_price AS DOUBLE) / CAST(prev_close_price AS DOUBLE)) * 100, 4) AS log_return_pct
    FROM i_units
), market AS (
    SELECT date, log_return_pct AS index_log_return_pct FROM i_returns WHERE ticker = '^ALPX'
), pairs AS (
    SELECT r.date, r.ticker, r.log_return_pct, m.index_log_return_pct,
        CAST(round(r.log_return_pct * 10000) AS HUGEINT) AS x, CAST(round(m.index_log_return_pct * 10000) AS HUGEINT) AS y
    FROM returns r JOIN market m ON m.date = r.date
), sums AS (
    SELECT *,
        count(*) OVER w AS n, sum(x) OVER w AS sx, sum(y) OVER w AS sy,
        sum(x * x) OVER w AS sxx, sum(y * y) OVER w AS syy, sum(x * y) OVER w AS sxy
    FROM pairs
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), moments AS (
    SELECT *, CAST(n * sxy - sx * sy AS DOUBLE) AS cov, CAST(n * sxx - sx * sx AS DOUBLE) AS vx,
        CAST(n * syy - sy * sy AS DOUBLE) AS vy
    FROM sums
)
SELECT date, ticker, log_return_pct, index_log_return_pct,
    CASE WHEN n >= 2 AND vy > 0 THEN round(cov / vy, 4) END AS beta_60d,
    CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN round(cov / sqrt(vx * vy), 4) END AS correlation_60d
FROM moments
