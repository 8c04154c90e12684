WITH month_ends AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(close * 10000 AS BIGINT) AS ticks
    FROM {{technical_indicators}}
    QUALIFY date = max(date) OVER (PARTITION BY symbol, date_trunc('month', date))
),
members AS (
    SELECT
        this.month_start,
        10 * (row_number() OVER (PARTITION BY this.month_start ORDER BY this.pct_from_ma50, this.symbol) - 1)
            // count(*) OVER (PARTITION BY this.month_start) + 1 AS decile,
        (2000000 * (later.ticks - this.ticks) + sign(later.ticks - this.ticks) * this.ticks) // (2 * this.ticks) AS move
    FROM month_ends AS this
    LEFT JOIN month_ends AS later
        ON later.symbol = this.symbol AND later.month_start = this.month_start + INTERVAL 1 MONTH
    WHERE this.pct_from_ma50 IS NOT NULL
)
SELECT
    month_start,
    CAST(decile AS INTEGER) AS decile,
    count(*) AS stock_count,
    CAST((2 * sum(move) + sign(sum(move)) * count(move)) // (2 * count(move)) * 0.0001 AS DECIMAL(18, 4))
        AS mean_next_return
FROM members
GROUP BY ALL
