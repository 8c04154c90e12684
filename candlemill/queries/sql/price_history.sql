SELECT symbol, date, close, ma_20, ma_50
FROM {{daily_metrics}}
QUALIFY date > max(date) OVER () - 365
