-- The figures of the five relations over a table `bronze_stock_prices`.
SELECT 'bronze_stock_prices' AS relation, 'table' AS kind, count(*) AS row_count, max(date) AS last_date,
    CAST(sum(volume) AS DECIMAL(38, 4)) AS measure_sum
FROM bronze_stock_prices
UNION ALL SELECT 'stg_stock_prices', 'view', count(*), max(date), sum(close) FROM {{stage_prices}}
UNION ALL SELECT 'int_daily_returns', 'view', count(*), max(date), sum(stddev_20) FROM {{daily_metrics}}
UNION ALL SELECT 'mart_technical_indicators', 'table', count(*), max(date), CAST(sum(rsi_14) AS DECIMAL(38, 4))
FROM {{technical_indicators}}
UNION ALL SELECT 'mart_sector_performance', 'table', count(*), max(date), sum(sector_avg_return)
FROM {{sector_performance}}
