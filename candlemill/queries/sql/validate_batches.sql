WITH counts AS (
    SELECT
        download_id,
        count(symbol) AS row_count,
        count(DISTINCT symbol) AS symbol_count,
        [
            CAST(count(symbol) = 0 AS BIGINT),
            count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0),
            count(*) FILTER (high < low),
            count(symbol) FILTER (date IS NULL OR close IS NULL)
        ] AS found
    FROM (SELECT DISTINCT download_id FROM history_quotes)
    LEFT JOIN {{unpivot_history}} USING (download_id)
    GROUP BY download_id
)
SELECT
    download_id,
    unnest(['not_empty', 'positive_prices', 'high_low', 'critical_nulls']) AS rule,
    unnest(found) AS violations,
    unnest(found) = 0 AS passed,
    list_max(found) = 0 AS batch_passed,
    row_count,
    symbol_count
FROM counts
