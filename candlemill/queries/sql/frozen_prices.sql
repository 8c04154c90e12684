WITH islands AS (
    SELECT
        *,
        bar_no - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island,
        date = max(date) OVER (PARTITION BY symbol) AS is_last
    FROM {{bar_returns}}
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, close, count(*) AS bar_count, bool_or(is_last) AS is_open
FROM islands
GROUP BY symbol, close, island
HAVING bar_count >= 5
