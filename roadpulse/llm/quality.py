"""Rule-based quality filtering for documents and their hosts.

A page can pass every rule and still come from a site that is mostly spam. To catch this, failures
are aggregated by host, each host's failure rate is shrunk towards the mean using a beta prior
fitted to all hosts, and the result is joined back to the documents. Only built-in Spark functions
are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

from roadpulse.llm.columns import has_word, bind_once, null_to_empty, pack_row, words
from roadpulse.llm.staging import materialise
from roadpulse.operators.joins import lookup_join

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FILTER_RESULT_COLUMNS = ("base_failed", "kept", "host_failure_rate", "host_rejected")

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Minimum and maximum prior strength (alpha + beta), as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Failing any of the four rules rejects a document and counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_lines_per_100_words: int = 5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = _exceeds_percent(
            "n_repeat_words", self.max_repeat_percent, "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        return (
            self.base_failed()
            | _exceeds_percent("n_symbols", self.max_symbol_percent, "word_chars")
            | _exceeds_percent(
                "n_dup_lines", self.max_duplicate_lines_per_100_words, "n_words"
            )
        )


def _exceeds_percent(count_column: str, max_percent: int, total_column: str) -> Column:
    return 100 * col(count_column) > max_percent * col(total_column)


def with_quality_metrics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over the full text without a shuffle. All are 0 for null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines that contain a
    word and duplicate an earlier line. ``n_repeat_words`` counts the words covered by 5-grams that
    occur more than once, including the first occurrence.
    """

    def compute_metrics(tokens: Column) -> Column:
        lines = F.filter(split(null_to_empty(text_column), "\n"), has_word)
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(null_to_empty(text_column), lit(SYMBOL_PATTERN)),
            bind_once(lines, _count_duplicates),
            _count_repeated_words(tokens),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    metrics = inline(transform(array(words(text_column)), compute_metrics))
    return documents.select(pack_row(documents, *METRIC_COLUMNS), metrics).select(
        "row.*", *METRIC_COLUMNS
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated windows. Candidates are found by hash, then verified by exact match."""

    def tag_with_position(window_hash: Column, start: Column) -> Column:
        return shiftleft(shiftright(window_hash, 32), 32) + start

    def serialise_window(tag: Column) -> Column:
        start = tag.bitwiseAND(2**31 - 1).cast("int")
        window_text = concat_ws(
            " ", *[tokens[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return concat_ws("\n", window_text, start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _entries_with_duplicate_keys(
            transform(hashes, tag_with_position), lambda tag: shiftright(tag, 32)
        )
        duplicates = _entries_with_duplicate_keys(
            transform(candidates, serialise_window),
            lambda w: substring_index(w, "\n", 1),
        )
        starts = transform(
            duplicates, lambda w: substring_index(w, "\n", -1).cast("int")
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            bind_once(sort_array(starts), count_covered_words)
        )

    return bind_once(_window_hashes(tokens), count_from_hashes)


def _window_hashes(tokens: Column) -> Column:
    """Hash each sliding window by combining word hashes, doubling the window width at each step."""

    def widen_windows(step: int, current_hashes: Column) -> Column:
        shifted_hashes = F.slice(current_hashes, step + 1, size(current_hashes))
        return zip_with(
            current_hashes,
            shifted_hashes,
            lambda a, b: shiftleft(a, step).bitwiseXOR(b),
        )

    hashes = transform(tokens, lambda word: xxhash64(word))
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = bind_once(hashes, partial(widen_windows, step))
        width = width + step
    return F.slice(hashes, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0)))


def _entries_with_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    return bind_once(
        sort_array(entries),
        lambda arr: bind_once(transform(arr, key_fn), partial(keep_duplicates, arr)),
    )


def extract_host(source: Column) -> Column:
    """Return the lowercase domain of a URL without ``www.``. Non-URL values are returned unchanged."""
    domain = regexp_replace(
        lower(try_parse_url(source, lit("HOST"))), r"^www\.|\.$", ""
    )
    return coalesce(domain, source)


def with_filter_results(
    metrics_df: DataFrame,
    source_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``FILTER_RESULT_COLUMNS`` to the output of ``with_quality_metrics``.

    ``source_column`` holds a URL or a name. ``host_failure_rate`` is the posterior mean fraction of
    a host's documents that fail a rule. A host is rejected only if both its posterior and observed
    rates exceed the threshold, so neither a few bad pages nor a high prior alone can reject it.
    A document is ``kept`` unless it fails a rule or ``host_rejected`` is true. ``base_failed`` flags
    documents that are too short or repetitive.

    Documents with a null source have no host, so their rate is null and only document-level rules
    apply. All input rows are preserved, and duplicate rows are counted separately. The input is
    materialised once, so drop the text column first if it is not needed downstream.
    """
    staged_df = materialise(
        metrics_df.select(
            pack_row(metrics_df, *FILTER_RESULT_COLUMNS),
            extract_host(col(source_column)).alias("host"),
            rules.base_failed().alias("base_failed"),
            rules.any_failed().alias("failed"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    host_stats_df = materialise(
        staged_df.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
        .withColumn("observed", col("failures") / col("documents"))
    )
    alpha, beta = fit_beta_prior(host_stats_df)
    posterior_mean = (col("failures") + alpha) / (col("documents") + alpha + beta)
    host_results_df = host_stats_df.select(
        "host",
        posterior_mean.alias("host_failure_rate"),
        (least(posterior_mean, "observed") > rules.max_host_failure_rate).alias(
            "host_rejected"
        ),
    )
    return (
        lookup_join(staged_df, host_results_df, ["host"], "serial", "left")
        .withColumn("host_rejected", coalesce("host_rejected", lit(False)))
        .withColumn("kept", ~col("failed") & ~col("host_rejected"))
        .select("row.*", *FILTER_RESULT_COLUMNS)
    )


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta by the method of moments from ``observed`` rates and ``documents`` counts.

    Sampling variance is subtracted first. Falls back to the weakest prior if the between-host
    variance cannot be estimated (a single host, one document per host, or a mean rate of 0 or 1).
    """
    mean, variance, sampling_noise = host_stats_df.agg(
        avg("observed"), var_samp("observed"), avg(1 / col("documents"))
    ).first()
    mean = mean or 0.0
    strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if variance is not None and 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = max(strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength
