-- One row per line of a JSON file, with the text of its six fields.
WITH parsed AS (
    SELECT
        file_id, ticker,
        ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'] AS wanted,
        TRY_CAST(unnest(lines) AS JSON) AS record,
        generate_subscripts(lines, 1) AS record_no
    FROM {{file_lines}}
    WHERE file_format = 'json'
)
SELECT
    file_id, ticker, record_no,
    list_transform(wanted, lambda name: json_extract_string(record, '$.' || name)) AS fields,
    json_type(record) = 'OBJECT' AND NOT list_has_any(
        list_transform(wanted[2:], lambda name: json_type(record, '$.' || name)),
        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
    ) AS is_well_formed
FROM parsed
