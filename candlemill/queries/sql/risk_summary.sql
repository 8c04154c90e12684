WITH peaks AS (
    SELECT
        *,
        max(ticks) OVER so_far AS peak,
        arg_max(date, (ticks, date)) OVER so_far AS peak_day,
        100 * (peak - ticks) / peak AS drawdown
    FROM {{bar_returns}}
    WINDOW so_far AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    symbol,
    count(move) AS n_returns,
    stddev_samp(move) / 10000 * sqrt(252) AS volatility,
    list(daily_return_pct ORDER BY move NULLS LAST)[(count(move) + 19) // 20] AS var_95,
    max(drawdown) AS max_drawdown_pct,
    first(peak_day ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS peak_date,
    first(date ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS trough_date
FROM peaks
GROUP BY symbol
