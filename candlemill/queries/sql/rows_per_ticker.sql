WITH quotes AS (SELECT *, min(run_date) OVER (PARTITION BY ticker, date) - date AS delay FROM {{converted_quotes}})
SELECT
    ticker,
    count(*) AS row_count,
    count(DISTINCT quote_id) AS quote_count,
    count(DISTINCT run_date) AS run_count,
    count(DISTINCT date) AS day_count,
    min(date) AS first_day,
    max(date) AS last_day,
    count(DISTINCT date) FILTER (delay > 2) AS late_days,
    CAST(max(delay) AS INTEGER) AS max_delay
FROM quotes
GROUP BY ticker
