SELECT
    file_name,
    count(*) AS lines,
    count(*) FILTER (starts_with(line, 'ID,')) AS headers,
    count(accepted.line_id) AS ok,
    lines - headers - ok AS malformed
FROM accident_lines
LEFT JOIN {{accepted_lines}} AS accepted USING (line_id)
GROUP BY file_name
