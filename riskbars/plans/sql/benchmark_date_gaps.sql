-- Stock trading dates of the daily mart on which an aliased index has no staged bar.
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
), framed AS (
    SELECT *,
        stddev_samp(log_return_pct) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd30,
        stddev_samp(log_return_pct) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS sd60,
        stddev_samp(log_return_pct) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS sd90,
        sum(CAST(close_price * 1000000000 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        sum(CAST(close_price * 1000000000 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
        count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n90,
        max(close_price) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS high_52w
    FROM returns
), dd AS (
    SELECT *,
        CAST((close_price - high_52w) * 1000000000 AS HUGEINT) AS da,
        CAST(high_52w * 1000000000 AS HUGEINT) AS db
    FROM framed
), metrics AS (
    SELECT date, ticker, company_name, close_price, daily_return_pct, log_return_pct,
        round(sd30 * sqrt(252), 4) AS volatility_30d,
        round(sd60 * sqrt(252), 4) AS volatility_60d,
        round(sd90 * sqrt(252), 4) AS volatility_90d,
        CAST(CAST((2 * s30 + n30 * 100000) // (2 * n30 * 100000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS sma_30d,
        CAST(CAST((2 * s90 + n90 * 100000) // (2 * n90 * 100000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS sma_90d,
        high_52w,
        CAST(CAST(sign(da) * (((2 * abs(da) * 1000000000 + db) // (2 * db) + 500) // 1000) AS DECIMAL(38, 0))
             * 0.0001 AS DECIMAL(20, 4)) AS drawdown_from_52w_high_pct
    FROM dd
), flagged AS (
    SELECT *, lag(sma_30d) OVER (PARTITION BY ticker ORDER BY date) AS p30,
        lag(sma_90d) OVER (PARTITION BY ticker ORDER BY date) AS p90
    FROM metrics
), first_closes AS (
    SELECT ticker, arg_min(close_price, date) AS first_close FROM bars GROUP BY ticker
), clean_index AS (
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
), index_bars AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY ingested_at DESC, close_price DESC, volume DESC NULLS LAST, index_name DESC NULLS LAST,
                     open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS pick
        FROM clean_index) WHERE pick = 1
), levels AS (
    SELECT date,
        max(CASE WHEN ticker = '^ALPX' THEN close_price END) AS main_index_close,
        max(CASE WHEN ticker = '^NMX5' THEN close_price END) AS us_index_close
    FROM index_bars GROUP BY date
), bases AS (
    SELECT
        (SELECT min(close_price) FROM clean_index WHERE ticker = '^ALPX'
            AND date = (SELECT min(date) FROM clean_index)) AS main_base,
        (SELECT min(close_price) FROM clean_index WHERE ticker = '^NMX5'
            AND date = (SELECT min(date) FROM clean_index)) AS us_base
), stock_units AS (
    SELECT f.*, s.company_name AS label_name, s.sector, s.industry, l.main_index_close, l.us_index_close,
        CAST(f.close_price * 1000000000 AS HUGEINT) AS cu, CAST(fc.first_close * 1000000000 AS HUGEINT) AS fu,
        CAST(l.main_index_close * 1000000000 AS HUGEINT) AS mu, CAST(b.main_base * 1000000000 AS HUGEINT) AS mb,
        CAST(l.us_index_close * 1000000000 AS HUGEINT) AS uu, CAST(b.us_base * 1000000000 AS HUGEINT) AS ub
    FROM flagged f
    JOIN first_closes fc ON fc.ticker = f.ticker
    LEFT JOIN sectors s ON s.ticker = f.ticker
    LEFT JOIN levels l ON l.date = f.date
    CROSS JOIN bases b
), stock_rows AS (
    SELECT u.date, u.ticker, u.label_name AS company_name, u.sector, u.industry, 'stock' AS row_type,
        u.close_price, bars.high_price, bars.low_price, bars.open_price, bars.volume,
        u.daily_return_pct, u.log_return_pct, u.sma_30d, u.sma_90d,
        CAST(CASE WHEN u.sma_30d > u.sma_90d AND u.p30 <= u.p90 THEN 1 ELSE 0 END AS BIGINT) AS golden_cross,
        CAST(CASE WHEN u.sma_30d < u.sma_90d AND u.p30 >= u.p90 THEN 1 ELSE 0 END AS BIGINT) AS death_cross,
        u.volatility_30d, u.volatility_60d, u.volatility_90d, u.high_52w, u.drawdown_from_52w_high_pct,
        CAST(CAST(sign(u.cu) * (((2 * abs(u.cu) * 1000000000 + u.fu) // (2 * u.fu) + 500) // 1000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS normalized_price,
        u.main_index_close, u.us_index_close,
        CAST(CAST(sign(u.mu) * (((2 * abs(u.mu) * 1000000000 + u.mb) // (2 * u.mb) + 500) // 1000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS main_index_normalized,
        CAST(CAST(sign(u.uu) * (((2 * abs(u.uu) * 1000000000 + u.ub) // (2 * u.ub) + 500) // 1000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS us_index_normalized
    FROM stock_units u JOIN bars ON bars.ticker = u.ticker AND bars.date = u.date
), index_units AS (
    SELECT *, CAST(close_price * 1000000000 AS HUGEINT) AS cu,
        CAST(first_value(close_price) OVER (PARTITION BY ticker ORDER BY date) * 1000000000 AS HUGEINT) AS fu
    FROM index_bars
), index_rows AS (
    SELECT date, ticker, index_name AS company_name, 'Benchmark' AS sector, 'Benchmark' AS industry,
        'benchmark' AS row_type, close_price, high_price, low_price, open_price, volume,
        CAST(NULL AS DECIMAL(20, 4)) AS daily_return_pct, CAST(NULL AS DOUBLE) AS log_return_pct,
        CAST(NULL AS DECIMAL(20, 4)) AS sma_30d, CAST(NULL AS DECIMAL(20, 4)) AS sma_90d,
        CAST(0 AS BIGINT) AS golden_cross, CAST(0 AS BIGINT) AS death_cross,
        CAST(NULL AS DOUBLE) AS volatility_30d, CAST(NULL AS DOUBLE) AS volatility_60d,
        CAST(NULL AS DOUBLE) AS volatility_90d, CAST(NULL AS DECIMAL(20, 9)) AS high_52w,
        CAST(NULL AS DECIMAL(20, 4)) AS drawdown_from_52w_high_pct,
        CAST(CAST(sign(cu) * (((2 * abs(cu) * 1000000000 + fu) // (2 * fu) + 500) // 1000) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) AS normalized_price,
        CAST(NULL AS DECIMAL(20, 9)) AS main_index_close, CAST(NULL AS DECIMAL(20, 9)) AS us_index_close,
        CAST(NULL AS DECIMAL(20, 4)) AS main_index_normalized, CAST(NULL AS DECIMAL(20, 4)) AS us_index_normalized
    FROM index_units
), perf AS (
    SELECT * FROM stock_rows UNION ALL SELECT * FROM index_rows
)
, stock_days AS (
    SELECT date, count(*) AS stock_rows FROM perf WHERE row_type = 'stock' GROUP BY date
)
SELECT 'main_index' AS alias, date, stock_rows FROM stock_days
WHERE date NOT IN (SELECT date FROM clean_index WHERE ticker = '^ALPX')
UNION ALL
SELECT 'us_index', date, stock_rows FROM stock_days
WHERE date NOT IN (SELECT date FROM clean_index WHERE ticker = '^NMX5')
