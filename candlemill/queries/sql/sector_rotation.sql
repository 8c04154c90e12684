WITH sums AS (
    SELECT
        CAST(date_trunc('month', date) AS DATE) AS month_start,
        sector,
        count(*) AS session_count,
        CAST(sum(sector_avg_return) AS DECIMAL(28, 4)) AS return_sum
    FROM {{sector_days}}
    WHERE sector IS NOT NULL AND sector_avg_return IS NOT NULL
    GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY month_start ORDER BY return_sum DESC) AS month_rank FROM sums)
SELECT ranked.*, earlier.month_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.sector = ranked.sector AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
