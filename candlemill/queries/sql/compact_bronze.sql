SELECT
    CAST(date_trunc('month', date) AS DATE) AS month_start,
    count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count,
    min(id) AS min_id,
    max(id) AS max_id,
    sum(close) AS close_sum,
    CAST(sum(volume) AS DECIMAL(38, 0)) AS volume_sum
FROM bronze_stock_prices
GROUP BY ALL
