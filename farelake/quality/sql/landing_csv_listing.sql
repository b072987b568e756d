SELECT f.filename, f.filename LIKE '%.csv' AS matches_pattern, count(line) AS line_count,
    (coalesce(sum(strlen(line) + 1), 0) + coalesce(strlen(header) + 1, 0))::BIGINT AS size_bytes
FROM landing_files f LEFT JOIN landing_lines USING (file_id)
WHERE translate(f.filename, 'CSV', 'csv') LIKE '%.csv'
GROUP BY f.filename, header
