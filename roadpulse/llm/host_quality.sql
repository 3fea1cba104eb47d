WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS serial, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [
            line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT serial, place, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM placed
),
repeated AS (
    SELECT serial, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY serial, five) > 1),
        range(5) AS steps(step)
    GROUP BY serial
),
measured AS (
    SELECT
        doc_id, source,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > word_chars OR 20 * n_dup_lines > n_words AS failed
    FROM split LEFT JOIN repeated USING (serial)
),
hosts AS (
    SELECT source, count(*) AS pages, avg(failed::INT) AS observed
    FROM measured WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT
        avg(observed) AS mean,
        (var_samp(observed) / (mean * (1 - mean)) - avg(1 / pages)) / (1 - avg(1 / pages)) AS rho,
        greatest(2, 1 / greatest(rho, 1 / 1001) - 1) AS strength
    FROM hosts
),
verdicts AS (
    SELECT
        source,
        (observed * pages + mean * strength) / (pages + strength) AS host_failure_rate,
        least(host_failure_rate, observed) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND rejected IS NOT TRUE AS kept,
    host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
