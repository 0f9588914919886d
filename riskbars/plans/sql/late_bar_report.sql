-- Delivered bars dated on or before their target table's last date that the target does not hold.
WITH dated AS (
    SELECT f.*, u.name, u.asset_class, CAST(timezone(u.exchange_tz, f."Date") AS DATE) AS local_date
    FROM feed_bars f JOIN universe u ON u.ticker = f.ticker
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, local_date ORDER BY fetched_at DESC, fetch_id DESC) AS pick,
        count(*) OVER (PARTITION BY ticker, local_date) AS deliveries,
        min(fetched_at) OVER (PARTITION BY ticker, local_date) AS first_fetched_at
    FROM dated
), staged AS (
    SELECT local_date AS date, ticker, name, asset_class, "Open" AS open, "High" AS high, "Low" AS low,
        "Close" AS close, "Volume" AS volume, deliveries, fetched_at, first_fetched_at
    FROM picked WHERE pick = 1
), targets AS (
    SELECT 'stock' AS asset_class, upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker, date FROM raw_daily_prices
    UNION ALL
    SELECT 'index', upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')), date FROM raw_benchmark_prices
), marks AS (
    SELECT 'stock' AS asset_class, max(date) AS mark FROM raw_daily_prices
    UNION ALL SELECT 'index', max(date) FROM raw_benchmark_prices
)
SELECT s.ticker, s.date, s.asset_class, s.first_fetched_at,
    CAST(date_diff('day', s.date, CAST(timezone('UTC', s.first_fetched_at) AS DATE)) AS BIGINT) AS lag_days
FROM staged s JOIN marks m ON m.asset_class = s.asset_class
WHERE s.date <= m.mark
  AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.asset_class = s.asset_class AND t.ticker = s.ticker AND t.date = s.date)
