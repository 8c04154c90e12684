WITH bars AS {{checked_download_bars}},
checks AS (
    SELECT
        download_id,
        count(symbol) AS row_count,
        CAST(count(symbol) = 0 AS BIGINT) AS not_empty,
        count(*) FILTER (list_min(raw_prices) <= 0) AS positive_prices,
        count(*) FILTER (raw_prices[2] < raw_prices[3]) AS high_low,
        count(symbol) FILTER (date IS NULL) AS critical_nulls,
        count(symbol) FILTER (date IS NULL) AS null_dates,
        CAST(0 AS BIGINT) AS null_symbols,
        count(*) FILTER (length(symbol) > 20) AS long_symbols,
        count(*) FILTER (bars.overflows) AS overflows,
        count(*) FILTER (is_repeated) AS repeated_keys,
        CAST(0 AS BIGINT) AS stored_keys
    FROM (SELECT DISTINCT download_id FROM history_quotes) LEFT JOIN bars USING (download_id)
    GROUP BY download_id
),
sound AS (
    SELECT download_id, min(download_id) OVER (PARTITION BY date, symbol) AS first_id
    FROM bars JOIN checks USING (download_id)
    WHERE positive_prices + high_low + null_dates + long_symbols + checks.overflows + repeated_keys = 0
),
contests AS (SELECT download_id, count(*) FILTER (first_id < download_id) AS lost FROM sound GROUP BY download_id)
SELECT checks.*, coalesce(lost, 0) AS contested_keys, if(lost = 0, row_count, 0) AS appended_rows
FROM checks LEFT JOIN contests USING (download_id)
