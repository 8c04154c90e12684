SELECT
    sector,
    date,
    count(*) AS stock_count,
    CAST((2 * sum(move) + sign(sum(move)) * count(move)) // (2 * count(move)) * 0.0001 AS DECIMAL(18, 4))
        AS sector_avg_return
FROM {{sector_returns}}
GROUP BY sector, date
