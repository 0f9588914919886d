-- The stock price table a stream over the whole feed ends with: the latest delivery of each
-- (ticker, local date), stamped with its own landing time.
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
), streamed AS (
    SELECT date, ticker, name AS company_name, open, high, low, close, volume, fetched_at AS ingested_at
    FROM staged WHERE asset_class = 'stock'
)
SELECT * FROM streamed
