-- Bars delivered with two or more distinct (Open, High, Low, Close, Volume) tuples.
WITH dated AS (
    SELECT f.*, CAST(timezone(u.exchange_tz, f."Date") AS DATE) AS local_date
    FROM feed_bars f JOIN universe u ON u.ticker = f.ticker
), versions AS (
    SELECT ticker, local_date, "Open", "High", "Low", "Close", "Volume", count(*) AS n,
        min(fetched_at) AS first_at, max(fetched_at) AS last_at
    FROM dated GROUP BY ticker, local_date, "Open", "High", "Low", "Close", "Volume"
)
SELECT ticker, local_date AS date, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
    min(CASE WHEN isfinite("Close") THEN "Close" END) AS min_close,
    max(CASE WHEN isfinite("Close") THEN "Close" END) AS max_close,
    min(first_at) AS first_fetched_at, max(last_at) AS last_fetched_at
FROM versions GROUP BY ticker, local_date HAVING count(*) >= 2
