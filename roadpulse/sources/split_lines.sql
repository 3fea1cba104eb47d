-- Every delivered line with its shape and its list of fields. Cut at its quotes, a line's pieces
-- lie outside and inside them in turn; an empty outside piece in the middle is a doubled quote.
WITH pieces AS (
    SELECT *, string_split(line, '"') AS cut FROM accident_lines
),
split AS (
    SELECT *, string_split(array_to_string(list_transform(cut, lambda piece, number: CASE
        WHEN number % 2 = 0 THEN piece
        WHEN piece = '' AND number NOT IN (1, len(cut)) THEN '"'
        ELSE replace(piece, ',', chr(31))
    END), ''), chr(31)) AS written
    FROM pieces
)
SELECT
    line_id, file_name, read_at, line,
    CASE
        WHEN starts_with(line, 'ID,') THEN 'header'
        WHEN len(written) = 46 THEN 'well_formed'
        ELSE 'malformed'
    END AS shape,
    [nullif(field, '') FOR field IN written] AS fields
FROM split
