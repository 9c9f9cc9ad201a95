WITH {{parsed_lines}}
SELECT file_path, line_no, reason, bad_field, line_text FROM parsed_lines WHERE reason IS NOT NULL
