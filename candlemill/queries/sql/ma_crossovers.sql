SELECT date, symbol, if(ma_20 > ma_50, 'up', 'down') AS direction, close, ma_20, ma_50
FROM {{daily_metrics}}
WHERE ma_20 <> ma_50
QUALIFY (ma_20 > ma_50) <> lag(ma_20 > ma_50) OVER (PARTITION BY symbol ORDER BY date)
