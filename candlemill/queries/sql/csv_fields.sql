-- One row per line of a CSV file, the header being record 0, with the text of its six fields.
WITH split AS (
    SELECT
        file_id, ticker,
        ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'] AS wanted,
        string_split(lines[1], ',') AS header,
        string_split(unnest(lines), ',') AS cells,
        generate_subscripts(lines, 1) - 1 AS record_no
    FROM {{file_lines}}
    WHERE file_format = 'csv'
), picked AS (
    SELECT *, list_transform(wanted, lambda name: cells[list_position(header, name)]) AS fields FROM split
)
SELECT
    file_id, ticker, record_no, fields,
    if(
        record_no = 0,
        list_sort(list_filter(header, lambda name: list_contains(wanted, name))) = list_sort(wanted),
        len(cells) = len(header) AND list_bool_and(
            list_transform(fields[2:], lambda cell: regexp_full_match(cell, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'))
        )
    ) AS is_well_formed
FROM picked
