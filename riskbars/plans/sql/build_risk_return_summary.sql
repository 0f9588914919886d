-- Per-stock risk and return summary with as_of 2027-01-08: growth, volatility means, drawdowns,
-- best and worst days, Sharpe proxy and 1-month, 3-month and year-to-date returns.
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
)
, ranked_bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
        count(*) OVER (PARTITION BY ticker) AS total
    FROM bars
), anchors AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
        arg_min(close_price, date) AS first_close, arg_max(close_price, date) AS last_close,
        max(CASE WHEN rn = total - 21 THEN close_price END) AS close_21,
        max(CASE WHEN rn = total - 63 THEN close_price END) AS close_63,
        arg_min(close_price, date) FILTER (WHERE year(date) = 2027) AS ytd_close
    FROM ranked_bars GROUP BY ticker
), agg AS (
    SELECT ticker,
        sum(CAST(round(volatility_30d * 10000) AS HUGEINT)) AS v30s, count(volatility_30d) AS v30n,
        sum(CAST(round(volatility_60d * 10000) AS HUGEINT)) AS v60s, count(volatility_60d) AS v60n,
        sum(CAST(round(volatility_90d * 10000) AS HUGEINT)) AS v90s, count(volatility_90d) AS v90n,
        arg_max_null(volatility_30d, date) AS current_volatility_30d,
        min(drawdown_from_52w_high_pct) AS max_drawdown_pct,
        arg_max_null(drawdown_from_52w_high_pct, date) AS current_drawdown_pct,
        max(daily_return_pct) AS best_day_return_pct,
        min(daily_return_pct) AS worst_day_return_pct,
        count(*) AS trading_days
    FROM metrics GROUP BY ticker
), endpoint_units AS (
    SELECT a.*, g.* EXCLUDE (ticker),
        CAST(date_diff('day', first_date, last_date) AS BIGINT) AS days_in_period,
        CAST(first_close * 1000000000 AS HUGEINT) AS fu, CAST(last_close * 1000000000 AS HUGEINT) AS lu,
        CAST(close_21 * 1000000000 AS HUGEINT) AS u21, CAST(close_63 * 1000000000 AS HUGEINT) AS u63,
        CAST(ytd_close * 1000000000 AS HUGEINT) AS uy
    FROM anchors a JOIN agg g ON a.ticker = g.ticker
), growth AS (
    SELECT *,
        round((pow(CAST((2 * lu * 1000000000 + fu) // (2 * fu) AS DOUBLE) / 1e9, 365.0 / days_in_period) - 1) * 100, 4) AS raw_cagr,
        CASE WHEN v30n > 0 THEN ((2 * v30s + v30n) // (2 * v30n)) / 10000.0 END AS avg_volatility_30d,
        CASE WHEN v60n > 0 THEN ((2 * v60s + v60n) // (2 * v60n)) / 10000.0 END AS avg_volatility_60d,
        CASE WHEN v90n > 0 THEN ((2 * v90s + v90n) // (2 * v90n)) / 10000.0 END AS avg_volatility_90d
    FROM endpoint_units
), finished AS (
    SELECT *,
        CASE WHEN days_in_period <> 0 AND isfinite(raw_cagr) THEN raw_cagr END AS cagr_pct,
        CAST(CAST(sign(lu - u21) * (((2 * abs(lu - u21) * 1000000000 + u21) // (2 * u21) + 50000) // 100000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS return_1m_pct,
        CAST(CAST(sign(lu - u63) * (((2 * abs(lu - u63) * 1000000000 + u63) // (2 * u63) + 50000) // 100000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS return_3m_pct,
        CAST(CAST(sign(lu - uy) * (((2 * abs(lu - uy) * 1000000000 + uy) // (2 * uy) + 50000) // 100000) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS return_ytd_pct
    FROM growth
), summary AS (
    SELECT f.ticker, s.company_name, s.sector, s.industry, first_date, last_date, first_close, last_close,
        days_in_period, cagr_pct, avg_volatility_30d, avg_volatility_60d, avg_volatility_90d,
        current_volatility_30d, CAST(max_drawdown_pct AS DECIMAL(20, 4)) AS max_drawdown_pct,
        CAST(current_drawdown_pct AS DECIMAL(20, 4)) AS current_drawdown_pct,
        best_day_return_pct, worst_day_return_pct, trading_days,
        CASE WHEN avg_volatility_30d <> 0 THEN round(cagr_pct / avg_volatility_30d, 4) END AS sharpe_proxy,
        return_1m_pct, return_3m_pct, return_ytd_pct
    FROM finished f LEFT JOIN sectors s ON s.ticker = f.ticker
)
SELECT * FROM summary
