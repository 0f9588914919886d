-- Per normalized symbol over all raw stock rows: last date and days behind the table's last date.
SELECT upper(regexp_replace(ticker, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS ticker, max(date) AS last_date,
    CAST(date_diff('day', max(date), (SELECT max(date) FROM raw_daily_prices)) AS BIGINT) AS behind_days
FROM raw_daily_prices GROUP BY 1
