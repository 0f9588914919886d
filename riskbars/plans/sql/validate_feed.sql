-- Feed rows that cannot be loaded as they stand, with the first rule they fail.
WITH checked AS (
    SELECT f.*, u.ticker IS NULL AS unknown,
        coalesce(CAST(timezone(u.exchange_tz, f."Date") AS TIME) <> TIME '00:00:00', false) AS off_midnight,
        NOT (coalesce(isfinite(f."Open"), false) AND coalesce(isfinite(f."High"), false)
             AND coalesce(isfinite(f."Low"), false) AND coalesce(isfinite(f."Close"), false)) AS missing
    FROM feed_bars f LEFT JOIN universe u ON u.ticker = f.ticker
)
SELECT "Date", ticker, fetch_id, fetched_at, "Open", "High", "Low", "Close",
    CASE WHEN unknown THEN 'unknown_ticker' WHEN off_midnight THEN 'not_local_midnight' ELSE 'missing_price' END AS rule
FROM checked WHERE unknown OR off_midnight OR missing
