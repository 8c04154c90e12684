SELECT indicators.*, sector, sector_avg_return, daily_return_rank
FROM {{technical_indicators}} AS indicators
JOIN {{sector_performance}} USING (date, symbol)
