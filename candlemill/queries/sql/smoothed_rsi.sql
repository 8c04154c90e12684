WITH RECURSIVE bars AS MATERIALIZED (
    SELECT
        date, symbol, bar_no,
        greatest(ticks - prev_ticks, 0) / 10000 AS gain,
        greatest(prev_ticks - ticks, 0) / 10000 AS loss
    FROM {{bar_returns}}
),
averages AS (
    SELECT symbol, CAST(15 AS BIGINT) AS bar_no, sum(gain) / 14 AS avg_gain, sum(loss) / 14 AS avg_loss
    FROM bars
    WHERE bars.bar_no <= 15
    GROUP BY symbol
    UNION ALL
    SELECT bars.symbol, bars.bar_no, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM averages JOIN bars ON bars.symbol = averages.symbol AND bars.bar_no = averages.bar_no + 1
)
SELECT date, symbol, avg_gain, avg_loss, if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi
FROM bars LEFT JOIN averages USING (symbol, bar_no)
