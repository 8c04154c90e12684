SELECT
    date, symbol,
    lag(close) OVER stock AS prev_close,
    close, daily_return_pct,
    CASE
        WHEN 5 * abs(ticks - lag(ticks, 2) OVER stock) <= lag(ticks, 2) OVER stock THEN 'rebound'
        WHEN 5 * abs(lead(ticks) OVER stock - prev_ticks) <= prev_ticks THEN 'spike'
        WHEN lead(ticks) OVER stock IS NULL THEN 'unconfirmed'
        ELSE 'level_shift'
    END AS kind
FROM {{bar_returns}}
WINDOW stock AS (PARTITION BY symbol ORDER BY date)
QUALIFY 5 * abs(ticks - prev_ticks) > prev_ticks
