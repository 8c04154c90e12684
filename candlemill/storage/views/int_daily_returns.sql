-- Prices are whole numbers of ten-thousandths here, and (2a + b) DIV 2b rounds a / b exactly, half away from zero.
WITH sums AS (
    SELECT
        *,
        lag(ticks) OVER (PARTITION BY symbol ORDER BY date) AS prev_ticks,
        CAST(count(*) OVER last_20 AS INT) AS n_20,
        sum(ticks) OVER last_20 AS sum_20,
        sum(ticks * ticks) OVER last_20 AS squares_20,
        count(volume) OVER last_20 AS volumes_20,
        sum(CAST(volume AS DECIMAL(19, 0))) OVER last_20 AS volume_20,
        count(*) OVER last_50 AS n_50,
        sum(ticks) OVER last_50 AS sum_50
    FROM (SELECT *, CAST(close * 10000 AS DECIMAL(12, 0)) AS ticks FROM {database}.stg_stock_prices)
    WINDOW
        last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
        last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
),
variances AS (
    SELECT *, n_20 * squares_20 - sum_20 * sum_20 AS spread, if(n_20 > 1, n_20 * (n_20 - 1), NULL) AS pairs
    FROM sums
),
roots AS (
    SELECT *, CAST(floor(sqrt(CAST(spread AS DOUBLE) / pairs)) AS DECIMAL(13, 0)) AS root
    FROM variances
)
SELECT
    date, symbol, open, high, low, close, volume,
    CAST(
        (2000000 * (ticks - prev_ticks) + if(ticks < prev_ticks, -1, 1) * prev_ticks) DIV (2 * prev_ticks) * 0.0001
        AS DECIMAL(18, 4)
    ) AS daily_return_pct,
    CAST((2 * sum_20 + 100 * n_20) DIV (200 * n_20) * 0.01 AS DECIMAL(11, 2)) AS ma_20,
    CAST((2 * sum_50 + 100 * n_50) DIV (200 * n_50) * 0.01 AS DECIMAL(11, 2)) AS ma_50,
    (2 * volume_20 + if(volume_20 < 0, -1, 1) * volumes_20) DIV if(volumes_20 > 0, 2 * volumes_20, NULL) AS vol_ma_20,
    CAST(
        (root + if(4 * spread >= (2 * root + 1) * (2 * root + 1) * pairs, 1, 0)) * 0.0001 AS DECIMAL(12, 4)
    ) AS stddev_20
FROM roots
