SELECT symbol, date, date = max(date) OVER () AS is_current, close, rsi_14, rsi_signal, trend_signal, ma_20, ma_50
FROM {{technical_indicators}}
QUALIFY date = max(date) OVER (PARTITION BY symbol)
