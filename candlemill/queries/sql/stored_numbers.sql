-- The rows of a table `raw_bars` in the stored types. A price goes through text, which is its shortest decimal form.
WITH converted AS (
    SELECT
        *,
        [open, high, low, close] AS raw_prices,
        list_transform(
            raw_prices,
            lambda price: TRY_CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 25)) AS DECIMAL(12, 4))
        ) AS prices,
        TRY_CAST(trunc(volume) AS BIGINT) AS shares
    FROM raw_bars
)
SELECT
    * EXCLUDE (prices, shares)
        REPLACE (prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, shares AS volume),
    len(list_filter(list_append(raw_prices, converted.volume), lambda number: NOT isnan(number)))
        > list_count(prices) + CAST(shares IS NOT NULL AS INTEGER) AS overflows
FROM converted
