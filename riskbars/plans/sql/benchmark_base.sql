-- The earliest date of all staged index bars, and each aliased index's close on it and first date.
WITH clean AS (
    SELECT
        date,
        upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        regexp_replace(index_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS index_name,
        CASE WHEN isfinite(open) THEN CAST(CAST(open AS VARCHAR) AS DECIMAL(20, 9)) END AS open_price,
        CASE WHEN isfinite(high) THEN CAST(CAST(high AS VARCHAR) AS DECIMAL(20, 9)) END AS high_price,
        CASE WHEN isfinite(low) THEN CAST(CAST(low AS VARCHAR) AS DECIMAL(20, 9)) END AS low_price,
        CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 9)) AS close_price,
        volume,
        ingested_at
    FROM raw_benchmark_prices
    WHERE isfinite(close) AND close > 0
), aliases AS (
    SELECT * FROM (VALUES ('main_index', '^ALPX'), ('us_index', '^NMX5')) AS v(alias, ticker)
)
SELECT a.alias, a.ticker, (SELECT min(date) FROM clean) AS base_date,
    (SELECT min(c.close_price) FROM clean c
     WHERE c.ticker = a.ticker AND c.date = (SELECT min(date) FROM clean)) AS base_close,
    (SELECT min(c.date) FROM clean c WHERE c.ticker = a.ticker) AS first_date
FROM aliases a
