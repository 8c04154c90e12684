-- A constant cancels out of the difference of two averages. Taking one off keeps doubles precise for large prices.
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT date, symbol, bar_no, (ticks - min(ticks) OVER (PARTITION BY symbol)) / 10000 AS price FROM {{bar_returns}}
),
averages AS (
    SELECT date, symbol, bar_no, price AS fast, price AS slow, CAST(0 AS DOUBLE) AS signal_line
    FROM bars
    WHERE bar_no = 1
    UNION ALL
    SELECT
        bars.date, bars.symbol, bars.bar_no,
        (2 * price + 11 * fast) / 13 AS next_fast,
        (2 * price + 25 * slow) / 27 AS next_slow,
        (2 * (next_fast - next_slow) + 8 * signal_line) / 10
    FROM averages JOIN bars ON bars.symbol = averages.symbol AND bars.bar_no = averages.bar_no + 1
)
SELECT date, symbol, fast - slow AS macd_line, signal_line, fast - slow - signal_line AS histogram
FROM averages
