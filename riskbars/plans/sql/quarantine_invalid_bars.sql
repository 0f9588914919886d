-- Raw stock rows the staging drops, with the first rule they fail.
SELECT *, CASE
        WHEN NOT (coalesce(isfinite(open), false) AND coalesce(isfinite(high), false)
                  AND coalesce(isfinite(low), false) AND coalesce(isfinite(close), false)) THEN 'missing_price'
        WHEN open <= 0 THEN 'non_positive_open'
        ELSE 'non_positive_close' END AS reason
FROM raw_daily_prices
WHERE NOT (coalesce(isfinite(open), false) AND coalesce(isfinite(high), false)
           AND coalesce(isfinite(low), false) AND coalesce(isfinite(close), false) AND open > 0 AND close > 0)
