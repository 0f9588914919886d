-- Age of the newest load of each raw table at 2027-01-08 18:00 UTC, graded pass/warn/error.
WITH latest AS (
    SELECT 'raw_daily_prices' AS source_table, max(ingested_at) AS latest_ingested_at FROM raw_daily_prices
    UNION ALL
    SELECT 'raw_benchmark_prices', max(ingested_at) FROM raw_benchmark_prices
), aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2027-01-08 18:00:00+00') - epoch_us(latest_ingested_at)) / 3600000000.0 AS age_hours
    FROM latest
)
SELECT source_table, latest_ingested_at, age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 168 THEN 'error' WHEN age_hours > 72 THEN 'warn' ELSE 'pass' END AS status
FROM aged
