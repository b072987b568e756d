SELECT * EXCLUDE (filename, line, reason) FROM $decoded_lines WHERE reason IS NULL
