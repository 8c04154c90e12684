-- What approx_feed_counts estimates.
WITH quotes AS {{converted_quotes}},
firsts AS (SELECT min(run_date) AS first_run FROM quotes WHERE date IS NOT NULL GROUP BY ticker, date)
SELECT
    run_date,
    count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count,
    count(DISTINCT (ticker, date)) FILTER (date IS NOT NULL) AS bar_count,
    (SELECT count(*) FROM firsts WHERE first_run <= run_date) AS bars_to_date
FROM quotes
GROUP BY run_date
ORDER BY run_date
