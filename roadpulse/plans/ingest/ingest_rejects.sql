SELECT
    line_id, file_name,
    coalesce(nullif(shape, 'well_formed'), broken_rule, 'duplicate') AS reason,
    id
FROM {{split_lines}}
LEFT JOIN {{judged_lines}} USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM {{cleaned_lines}})
