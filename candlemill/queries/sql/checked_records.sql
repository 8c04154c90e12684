WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d{2}-\d{2}') AS DATE) AS date
    FROM (SELECT 'csv' AS file_format, * FROM {{csv_fields}} UNION ALL SELECT 'json', * FROM {{json_fields}})
)
SELECT
    file_id, CAST(record_no AS INTEGER) AS record_no, ticker, date,
    TRY_CAST(fields[2] AS DOUBLE) AS open,
    TRY_CAST(fields[3] AS DOUBLE) AS high,
    TRY_CAST(fields[4] AS DOUBLE) AS low,
    TRY_CAST(fields[5] AS DOUBLE) AS close,
    TRY_CAST(fields[6] AS DOUBLE) AS volume,
    file_format,
    bool_and((is_well_formed AND (record_no = 0 OR date IS NOT NULL)) IS TRUE) OVER (PARTITION BY file_id) AS is_sound
FROM dated
