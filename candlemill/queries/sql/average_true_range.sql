WITH RECURSIVE bars AS MATERIALIZED (
    SELECT
        date, symbol, close, bar_no,
        greatest(high - low, abs(high - lag(close) OVER stock), abs(low - lag(close) OVER stock)) AS true_range
    FROM {{bar_returns}}
    WINDOW stock AS (PARTITION BY symbol ORDER BY date)
),
averages AS (
    SELECT symbol, CAST(14 AS BIGINT) AS bar_no, sum(true_range) / 14 AS atr
    FROM bars
    WHERE bars.bar_no <= 14
    GROUP BY symbol
    UNION ALL
    SELECT bars.symbol, bars.bar_no, (13 * atr + true_range) / 14
    FROM averages JOIN bars ON bars.symbol = averages.symbol AND bars.bar_no = averages.bar_no + 1
)
SELECT date, symbol, true_range, atr, 100 * atr / close AS atr_pct
FROM bars LEFT JOIN averages USING (symbol, bar_no)
