SELECT * EXCLUDE (file_format, is_sound)
FROM {{checked_records}}
WHERE file_format = 'csv' AND is_sound AND record_no > 0
