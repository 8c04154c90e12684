SELECT
    symbol,
    CAST(date_trunc('week', date) AS DATE) AS week_start,
    first(open ORDER BY date) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY date) AS close,
    CAST(sum(volume) AS DECIMAL(38, 0)) AS volume,
    count(*) AS day_count
FROM {{standing_quotes}}
GROUP BY ALL
