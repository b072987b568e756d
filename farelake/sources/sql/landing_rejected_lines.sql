SELECT file_id, line_no, filename, line, reason FROM $decoded_lines WHERE reason IS NOT NULL
