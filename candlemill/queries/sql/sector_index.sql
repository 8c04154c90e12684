SELECT
    *,
    100 * product(1 + coalesce(sector_avg_return, 0) / 100) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM {{sector_days}}
