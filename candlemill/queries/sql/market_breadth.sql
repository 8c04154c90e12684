SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY date) AS BIGINT) AS ad_line
FROM (
    SELECT
        date,
        count(*) AS stock_count,
        count(*) FILTER (daily_return_pct > 0) AS advancers,
        count(*) FILTER (daily_return_pct < 0) AS decliners,
        count(*) FILTER (daily_return_pct = 0) AS unchanged,
        count(*) FILTER (close > ma_50) AS above_ma50,
        count(*) FILTER (rsi_signal = 'Overbought') AS overbought,
        count(*) FILTER (rsi_signal = 'Oversold') AS oversold,
        count(*) FILTER (trend_signal = 'Bullish') AS bullish,
        count(*) FILTER (trend_signal = 'Bearish') AS bearish
    FROM {{technical_indicators}}
    GROUP BY date
)
