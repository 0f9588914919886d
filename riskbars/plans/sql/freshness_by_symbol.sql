-- Per normalized symbol: newest load, newest bar, age in hours at 2027-01-08 18:00 UTC, grade.
WITH per AS (
    SELECT upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        max(ingested_at) AS latest_ingested_at, max(date) AS latest_date
    FROM raw_daily_prices GROUP BY 1
), aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2027-01-08 18:00:00+00') - epoch_us(latest_ingested_at)) / 3600000000.0 AS age_hours
    FROM per
)
SELECT ticker, latest_ingested_at, latest_date, age_hours,
    CASE WHEN age_hours > 168 THEN 'error' WHEN age_hours > 72 THEN 'warn' ELSE 'pass' END AS status
FROM aged
