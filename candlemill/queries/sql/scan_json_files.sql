SELECT * EXCLUDE (file_format, is_sound)
FROM {{checked_records}}
WHERE file_format = 'json' AND is_sound
