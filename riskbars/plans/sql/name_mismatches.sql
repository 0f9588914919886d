-- Stocks whose stripped loaded names disagree with each other or with the symbol list.
WITH clean AS (
    SELECT
        date,
        upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker,
        regexp_replace(company_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS company_name,
        CAST(CAST(open AS VARCHAR) AS DECIMAL(20, 9)) AS open_price,
        CAST(CAST(high AS VARCHAR) AS DECIMAL(20, 9)) AS high_price,
        CAST(CAST(low AS VARCHAR) AS DECIMAL(20, 9)) AS low_price,
        CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 9)) AS close_price,
        volume,
        ingested_at
    FROM raw_daily_prices
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND open > 0 AND close > 0
), names AS (
    SELECT DISTINCT ticker, company_name FROM clean WHERE company_name IS NOT NULL
), per AS (
    SELECT n.ticker, u.name AS universe_name, count(*) AS loaded_names,
        count(*) FILTER (WHERE n.company_name <> u.name) AS differ
    FROM names n LEFT JOIN universe u ON u.ticker = n.ticker GROUP BY 1, 2
)
SELECT p.ticker, p.loaded_names, p.universe_name, s.company_name AS sector_name
FROM per p LEFT JOIN sectors s ON s.ticker = p.ticker
WHERE p.loaded_names > 1 OR p.differ > 0
