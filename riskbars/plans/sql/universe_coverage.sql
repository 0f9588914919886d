-- Delivered rows, loaded rows and loaded range of every requested symbol, with a status.
WITH delivered AS (
    SELECT ticker, count(*) AS feed_rows FROM feed_bars GROUP BY ticker
), loaded AS (
    SELECT 'stock' AS asset_class, upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker, date FROM raw_daily_prices
    UNION ALL
    SELECT 'index', upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), date FROM raw_benchmark_prices
), per AS (
    SELECT asset_class, ticker, count(*) AS loaded_rows, min(date) AS first_loaded, max(date) AS last_loaded
    FROM loaded GROUP BY 1, 2
)
SELECT u.ticker, u.asset_class, coalesce(d.feed_rows, 0) AS feed_rows, coalesce(p.loaded_rows, 0) AS loaded_rows,
    p.first_loaded, p.last_loaded,
    CASE WHEN coalesce(d.feed_rows, 0) = 0 THEN 'no_data'
         WHEN coalesce(p.loaded_rows, 0) = 0 THEN 'not_loaded' ELSE 'ok' END AS status
FROM universe u LEFT JOIN delivered d ON d.ticker = u.ticker
LEFT JOIN per p ON p.ticker = u.ticker AND p.asset_class = u.asset_class
