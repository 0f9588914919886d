-- Staged stock bars: rows with four finite prices, open > 0 and close > 0; symbols
-- upper-cased after stripping white space, names stripped, prices as decimal(20, 9).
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
