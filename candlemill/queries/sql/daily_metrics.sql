WITH sums AS (
    SELECT
        *,
        count(*) OVER fast AS n,
        sum(ticks) OVER fast AS total,
        sum(CAST(ticks AS HUGEINT) * ticks) OVER fast AS squares,
        count(volume) OVER fast AS volumes,
        sum(volume) OVER fast AS traded,
        count(*) OVER slow AS slow_n,
        sum(ticks) OVER slow AS slow_total
    FROM {{bar_returns}}
    WINDOW
        fast AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
        slow AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
), roots AS (
    SELECT
        *,
        n * squares - total * total AS spread,
        CAST(floor(sqrt(spread / nullif(n * (n - 1), 0))) AS HUGEINT) AS root
    FROM sums
)
SELECT
    date, symbol, open, high, low, close, volume, daily_return_pct,
    CAST((2 * total + 100 * n) // (200 * n) * 0.01 AS DECIMAL(11, 2)) AS ma_20,
    CAST((2 * slow_total + 100 * slow_n) // (200 * slow_n) * 0.01 AS DECIMAL(11, 2)) AS ma_50,
    CAST((2 * traded + sign(traded) * volumes) // (2 * volumes) AS BIGINT) AS vol_ma_20,
    CAST(if(4 * spread >= (2 * root + 1) * (2 * root + 1) * n * (n - 1), root + 1, root) * 0.0001 AS DECIMAL(12, 4))
        AS stddev_20
FROM roots
