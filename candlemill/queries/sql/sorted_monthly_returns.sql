-- The returns whose quantiles approx_return_quantiles estimates.
SELECT sector, CAST(date_trunc('month', date) AS DATE) AS month, list(daily_return_pct ORDER BY move) AS returns
FROM {{sector_returns}}
WHERE move IS NOT NULL
GROUP BY ALL
