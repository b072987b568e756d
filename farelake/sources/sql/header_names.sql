-- Each landing file with the column names of its header.
SELECT file_id, filename, header,
    list_transform(
        string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
        lambda name: translate(
            trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
FROM landing_files
