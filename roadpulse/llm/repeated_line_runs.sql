-- Without winnowing: every window of three worded lines, and every shorter one of over 50 words,
-- is compared with all others.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT
        doc_id, further, number AS first, max(number) OVER run AS last,
        list(line) OVER run AS content
    FROM lines, range(3) AS widths(further)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW run AS (
        PARTITION BY doc_id, further ORDER BY number ROWS BETWEEN CURRENT ROW AND further FOLLOWING
    )
),
later AS (
    FROM windows
    WHERE len(content) = further + 1 AND (
        len(content) = 3
        OR len(regexp_extract_all(array_to_string(content, ' '), '[^\x20\x09-\x0D]+')) > 50
    )
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS gone FROM later
),
judged AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS gone_before
    FROM lines LEFT JOIN removed USING (doc_id, number)
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(gone) AS n_removed_lines,
    count(gone) FILTER (gone_before IS NULL) AS n_runs,
    if(n_lines > 0, sha256(coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''
    )), NULL) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
