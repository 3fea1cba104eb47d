SELECT * EXCLUDE (line_id) FROM {{cleaned_lines}}
