-- NULL and NaN counts of every column of both raw tables.
SELECT 'raw_daily_prices' AS table_name, 'date' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'ticker' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE ticker IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'company_name' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE company_name IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'open' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE open IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(open)) AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'high' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE high IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(high)) AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'low' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE low IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(low)) AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'close' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE close IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(close)) AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'volume' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE volume IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_daily_prices' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE ingested_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_daily_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'date' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'ticker' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE ticker IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'index_name' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE index_name IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'open' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE open IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(open)) AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'high' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE high IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(high)) AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'low' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE low IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(low)) AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'close' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE close IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(close)) AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'volume' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE volume IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_benchmark_prices
UNION ALL
SELECT 'raw_benchmark_prices' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE ingested_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM raw_benchmark_prices
