SELECT
    file_id, files.ticker, files.file_format, landed_at,
    CASE
        WHEN len(lines) > 0 AND files.file_format NOT IN ('csv', 'json') THEN 'unknown_format'
        WHEN file_id IN (SELECT file_id FROM {{csv_fields}} WHERE record_no = 0 AND NOT is_well_formed)
            THEN 'bad_header'
        WHEN file_id IN (SELECT file_id FROM {{checked_records}} WHERE NOT is_sound) THEN 'bad_record'
        ELSE 'empty'
    END AS reason
FROM quote_files AS files JOIN {{file_lines}} USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM {{checked_records}} WHERE is_sound AND record_no > 0)
