SELECT file_id, ticker, file_format, list_filter(string_split_regex(body, '\r?\n'), lambda line: line <> '') AS lines
FROM quote_files
