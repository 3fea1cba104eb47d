"""Deduplicate runs of lines across the corpus by winnowing, keeping the first occurrence.

1. Fingerprint each window of ``min_lines`` line hashes by its minimum (Schleimer, Wilkerson and
   Aiken, 2003), so two copies of a run that long are guaranteed to share a fingerprint. A line can
   be a whole paragraph, so shorter windows with at least ``min_words`` words are fingerprinted too.
2. Join positions on fingerprint and discard fingerprints that occur only once.
3. Extend each match in both directions over the windows that selected its fingerprint. Equal
   extensions are grouped rather than compared pairwise, so a line shared by a million pages
   produces a million rows instead of a quadratic number of pairs.
4. Mark all but the earliest occurrence of each extension as duplicates, merge overlapping
   duplicates into maximal runs, and remove those runs.

Only built-in Spark functions are used, and text is not shuffled until the last step.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadpulse.llm import columns
from roadpulse.llm.columns import index_range, bind_once, span
from roadpulse.llm.groups import join_groups, find_duplicate_keys
from roadpulse.llm.staging import materialise

MIN_LINES = 3
MIN_WORDS = 51
OUTPUT_COLUMNS = ("n_lines", "n_removed_lines", "removed_runs", "kept_text")


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add ``kept_text``: the text with long runs of lines removed if they also occur earlier.

    A run is long if it has at least ``min_lines`` lines or at least ``min_words`` words.

    Occurrences are ordered by document id (nulls last, ties broken by text hash), then by start
    line. Lines are split on line feeds and compared by a 64-bit hash. Lines without words are
    ignored when matching, but are removed if they fall inside a duplicate run. Also adds
    ``n_lines``, ``n_removed_lines`` and ``removed_runs``, an array of zero-based, half-open
    (start, stop) line ranges.

    All input rows are preserved. Null text stays null and has no lines. Rows with the same id and
    text count as one document: they get the same result and are not deduplicated against each other.
    """
    if min_lines < 1:
        raise ValueError(f"a run has at least one line, got {min_lines}")
    keyed_df = documents.select(
        columns.pack_row(documents, *OUTPUT_COLUMNS),
        columns.document_key(id_column, text_column).alias("document"),
    )
    lines = split(col("row")[text_column], "\n")
    fingerprints = _fingerprints(lines, min_lines, min_words)
    fingerprints_df = materialise(keyed_df.select("document", inline(fingerprints)))
    duplicates_df = _find_duplicate_windows(
        _match_fingerprints(fingerprints_df), min_lines
    )
    spans = _longest_per_start(collect_set(span(col("start"), col("stop"))))
    runs_df = duplicates_df.groupBy("document").agg(
        columns.merge_spans(spans).alias("runs")
    )
    removed_runs = col("removed_runs")
    duplicate_keys_df = find_duplicate_keys(keyed_df, ["document"])
    return (
        join_groups(keyed_df, runs_df, ["document"], [], "left", duplicate_keys_df)
        .select(
            "row", lines.alias("lines"), coalesce("runs", array()).alias("removed_runs")
        )
        .select(
            "row",
            coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
            aggregate(
                removed_runs,
                lit(0).cast("long"),
                lambda acc, run: acc + run["stop"] - run["start"],
            ).alias("n_removed_lines"),
            removed_runs,
            _remove_line_runs(col("lines"), removed_runs).alias("kept_text"),
        )
        .select("row.*", *OUTPUT_COLUMNS)
    )


def _fingerprints(lines: Column, window_size: int, min_words: int) -> Column:
    """Return each fingerprint with the line ``hashes`` and ``numbers`` of the windows that select it."""

    def winnow(line_numbers: Column, hashes: Column) -> Column:
        def find_leftmost_minimum(start: Column) -> Column:
            window_hashes = array(
                *[hashes[start + offset] for offset in range(window_size)]
            )
            return (
                start
                + array_position(window_hashes, array_min(window_hashes)).cast("int")
                - 1
            )

        def select_fingerprints(min_indices: Column) -> Column:
            def find_run_boundaries(offset: int) -> Column:
                starts = index_range(size(min_indices))
                return F.filter(
                    starts,
                    lambda i: ~min_indices[i].eqNullSafe(get(min_indices, i + offset)),
                )

            def build_fingerprint(first_window: Column, last_window: Column) -> Column:
                return struct(
                    hashes[min_indices[first_window]].alias("fingerprint"),
                    _slice_array(hashes, first_window, last_window + window_size).alias(
                        "hashes"
                    ),
                    _slice_array(
                        line_numbers, first_window, last_window + window_size
                    ).alias("numbers"),
                )

            return zip_with(
                find_run_boundaries(-1), find_run_boundaries(1), build_fingerprint
            )

        return bind_once(
            transform(
                index_range(size(hashes) - window_size + 1), find_leftmost_minimum
            ),
            select_fingerprints,
        )

    def fingerprint_document(bound_lines: Column) -> Column:
        def fingerprint_lines(line_numbers: Column) -> Column:
            hashes = transform(line_numbers, lambda i: xxhash64(bound_lines[i]))
            word_counts = transform(
                line_numbers, lambda i: size(columns.words(bound_lines[i]))
            )

            def fingerprint_windows(
                bound_hashes: Column, bound_word_counts: Column
            ) -> Column:
                passage_fingerprints = [
                    _passage_fingerprints(
                        line_numbers, bound_hashes, bound_word_counts, width, min_words
                    )
                    for width in range(1, window_size)
                ]
                return concat(winnow(line_numbers, bound_hashes), *passage_fingerprints)

            return bind_once(
                hashes,
                lambda bound_hashes: bind_once(
                    word_counts, partial(fingerprint_windows, bound_hashes)
                ),
            )

        nonblank_indices = F.filter(
            index_range(size(bound_lines)), lambda i: columns.has_word(bound_lines[i])
        )
        return bind_once(nonblank_indices, fingerprint_lines)

    return bind_once(lines, fingerprint_document)


def _passage_fingerprints(
    line_numbers: Column,
    hashes: Column,
    word_counts: Column,
    width: int,
    min_words: int,
) -> Column:
    """Return a fingerprint for each window of ``width`` lines with at least ``min_words`` words."""

    def has_min_words(start: Column) -> Column:
        return sum(word_counts[start + offset] for offset in range(width)) >= min_words

    def build_fingerprint(start: Column) -> Column:
        def slice_window(values: Column) -> Column:
            return array(*[values[start + offset] for offset in range(width)])

        return struct(
            xxhash64(slice_window(hashes)).alias("fingerprint"),
            slice_window(hashes).alias("hashes"),
            slice_window(line_numbers).alias("numbers"),
        )

    return transform(
        F.filter(index_range(size(hashes) - width + 1), has_min_words),
        build_fingerprint,
    )


def _slice_array(values: Column, start: Column, stop: Column) -> Column:
    """Slice by index, because Spark's ``slice`` copies the whole array on each call inside a lambda."""
    return transform(index_range(stop - start), lambda offset: values[start + offset])


def _match_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    duplicate_keys_df = find_duplicate_keys(fingerprints_df, ["fingerprint"])
    return join_groups(
        fingerprints_df, duplicate_keys_df, ["fingerprint"], ["document", "numbers"]
    )


def _find_duplicate_windows(matches_df: DataFrame, window_size: int) -> DataFrame:
    """Extend matches to ``window_size`` lines and return the windows that also occur earlier.

    A passage with fewer lines is not extended and forms a single window.
    """
    offset = col("shift")
    join_keys = ["fingerprint", "extension"]
    width = least(size("hashes"), lit(window_size))
    windows_df = materialise(
        matches_df.withColumn(
            "shift", explode(index_range(size("hashes") - width + 1))
        ).select(
            "fingerprint",
            xxhash64(F.slice("hashes", offset + 1, width)).alias("extension"),
            "document",
            get("numbers", offset).alias("start"),
            (get("numbers", offset + width - 1) + 1).alias("stop"),
        )
    )
    position = struct("document", "start")
    duplicate_keys_df = find_duplicate_keys(
        windows_df, join_keys, F.min(position).alias("earliest")
    )
    return join_groups(windows_df, duplicate_keys_df, join_keys, [position]).filter(
        position > col("earliest")
    )


def _longest_per_start(spans: Column) -> Column:
    """Keep the longest span for each start position.

    No strictly nested spans remain, because an inner duplicate extends to the end of the outer one.
    """

    def keep_longest(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda current, i: ~current["start"].eqNullSafe(
                get(sorted_spans, i + 1)["start"]
            ),
        )

    return bind_once(sort_array(spans), keep_longest)


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    def slice_lines(gap: Column) -> Column:
        return _slice_array(lines, gap["start"], gap["stop"])

    remaining_lines = flatten(transform(columns.gaps(runs, size(lines)), slice_lines))
    return when(lines.isNotNull(), array_join(remaining_lines, "\n"))
