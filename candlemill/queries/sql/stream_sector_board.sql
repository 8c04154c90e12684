SELECT
    date, sector,
    count(*) AS return_count,
    CAST((2 * sum(move) + sign(sum(move)) * count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(18, 4)) AS avg_return,
    first(symbol ORDER BY move DESC, symbol) AS best_symbol,
    max(daily_return_pct) AS best_return
FROM {{sector_returns}}
WHERE move IS NOT NULL
GROUP BY ALL
