-- Per requested stock: rows of the batch an incremental load with as_of 2027-01-08 would
-- append after the table's last loaded date, with batch totals on every row.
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
), batch AS (
    SELECT * FROM staged
    WHERE asset_class = 'stock' AND date > (SELECT max(date) FROM raw_daily_prices) AND date < DATE '2027-01-09'
), per AS (
    SELECT ticker, count(*) AS n FROM batch GROUP BY ticker
)
SELECT u.ticker, coalesce(p.n, 0) AS bar_rows, coalesce(p.n, 0) > 0 AS has_data,
    (SELECT count(*) FROM batch) AS batch_rows, (SELECT count(DISTINCT ticker) FROM batch) AS batch_tickers
FROM universe u LEFT JOIN per p ON p.ticker = u.ticker
WHERE u.asset_class = 'stock'
