SELECT
    date, symbol,
    CAST(prev_ticks * 0.0001 AS DECIMAL(12, 4)) AS prev_close,
    daily_return_pct,
    greatest(daily_return_pct, 0) AS gain,
    greatest(-daily_return_pct, 0) AS loss,
    avg(greatest(move, 0)) OVER frame / 10000 AS avg_gain_14,
    avg(greatest(-move, 0)) OVER frame / 10000 AS avg_loss_14
FROM {{bar_returns}}
WINDOW frame AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
