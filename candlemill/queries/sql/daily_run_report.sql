WITH store AS {{daily_load}},
runs AS (
    SELECT
        run_date,
        CASE bool_and(status = 'ok') FILTER (is_offered)
            WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'empty'
        END AS status,
        count(*) FILTER (is_offered) AS offered_rows,
        count(DISTINCT symbol) FILTER (is_offered) AS offered_symbols
    FROM {{converted_quotes}}
    GROUP BY run_date
)
SELECT *, today_rows = 0 AS is_stale
FROM (
    SELECT
        *,
        (SELECT count(*) FROM store WHERE inserted_on = run_date) AS inserted_rows,
        (SELECT count(*) FROM store WHERE (inserted_on > run_date) IS NOT TRUE) AS total_rows,
        (SELECT count(*) FROM store WHERE (inserted_on > run_date) IS NOT TRUE AND date = run_date) AS today_rows
    FROM runs
)
