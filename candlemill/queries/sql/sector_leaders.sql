SELECT
    bars.date, symbol, bars.sector,
    rank() OVER (PARTITION BY bars.date, bars.sector ORDER BY move DESC) AS sector_rank,
    daily_return_pct,
    CAST(daily_return_pct - sector_avg_return AS DECIMAL(19, 4)) AS excess_return
FROM {{sector_returns}} AS bars
JOIN {{sector_days}} AS means ON means.date = bars.date AND means.sector IS NOT DISTINCT FROM bars.sector
WHERE move IS NOT NULL
QUALIFY sector_rank <= 3
