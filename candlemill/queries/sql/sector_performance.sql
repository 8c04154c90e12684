SELECT
    bars.date, symbol, stocks.sector, close, daily_return_pct, rsi_14, rsi_signal, trend_signal,
    ma_20, ma_50, bb_upper, bb_lower, sector_avg_return,
    rank() OVER (PARTITION BY bars.date ORDER BY daily_return_pct DESC NULLS LAST) AS daily_return_rank
FROM {{technical_indicators}} AS bars
LEFT JOIN (SELECT symbol, min(sector) AS sector FROM sector_map GROUP BY symbol) AS stocks USING (symbol)
JOIN {{sector_days}} AS means ON means.date = bars.date AND means.sector IS NOT DISTINCT FROM stocks.sector
