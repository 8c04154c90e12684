WITH bars AS {{checked_download_bars}},
checks AS (
    SELECT
        download_id,
        count(bars.symbol) AS row_count,
        count(bars.symbol) FILTER (bars.date IS NULL) AS null_dates,
        count(*) FILTER (length(bars.symbol) > 20) AS long_symbols,
        count(*) FILTER (bars.overflows) AS overflows,
        count(*) FILTER (is_repeated) AS repeated_keys,
        count(store.id) AS stored_keys
    FROM (SELECT DISTINCT download_id FROM history_quotes)
    LEFT JOIN bars USING (download_id)
    LEFT JOIN bronze_stock_prices AS store ON store.date = bars.date AND store.symbol = bars.symbol
    GROUP BY download_id
),
clean AS (
    SELECT download_id, min(download_id) OVER (PARTITION BY date, symbol) AS first_id
    FROM bars JOIN checks USING (download_id)
    WHERE null_dates + long_symbols + checks.overflows + repeated_keys + stored_keys = 0
),
accepted AS (SELECT download_id FROM clean GROUP BY download_id HAVING min(first_id) = download_id)
SELECT *, if(download_id IN (FROM accepted), row_count, 0) AS appended_rows
FROM checks
