WITH raw_bars AS {{unpivot_history}}
SELECT *, date IS NOT NULL AND count(*) OVER (PARTITION BY download_id, date, symbol) > 1 AS is_repeated
FROM {{stored_numbers}}
