SELECT *, bad_prices + high_below_low + critical_nulls = 0 AS passed
FROM (
    SELECT
        to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
        count(*) AS quote_count,
        count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS bad_prices,
        count(*) FILTER (high < low AND NOT isnan(low)) AS high_below_low,
        count(*) FILTER (date IS NULL OR close IS NULL OR isnan(close)) AS critical_nulls
    FROM (SELECT DISTINCT ON (quote_id) * FROM daily_quotes)
    GROUP BY ALL
)
