WITH flows AS (
    SELECT
        *,
        if(volume > 0, volume, 0) AS shares,
        (high + low + close) / 3 * shares AS money,
        sign(high + low + close - lag(high + low + close) OVER (PARTITION BY symbol ORDER BY date)) AS side
    FROM {{bar_returns}}
)
SELECT
    date, symbol,
    CAST(sum(CASE sign(ticks - prev_ticks) WHEN 1 THEN shares WHEN -1 THEN -shares ELSE 0 END) OVER so_far
        AS DECIMAL(38, 0)) AS on_balance_volume,
    sum(money) OVER long / nullif(sum(shares) OVER long, 0) AS weighted_price,
    100 * coalesce(sum(money) FILTER (side = 1) OVER short, 0) / nullif(sum(money) FILTER (side <> 0) OVER short, 0)
        AS money_flow_index
FROM flows
WINDOW
    so_far AS (PARTITION BY symbol ORDER BY date),
    long AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
    short AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
