"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

Suffixes that share their first ``length`` bytes are adjacent in a suffix array. They also share a
minimizer, so the array is sharded by minimizer and each shard is built with ``SuffixSorter``.

Shards with a single, non-repeating segment cannot contain a match and are skipped. Identical
segments are deduplicated and carry a copy count. Shards that are still oversized, because many
documents quote the same short passage, are resharded by minimizers of longer n-grams.

Running the same search on words instead of bytes finds repeated passages of any byte length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
)

from roadpulse.llm import arrays, columns
from roadpulse.llm.groups import join_groups, find_duplicate_keys, aggregate_groups
from roadpulse.llm.minimizers import split_into_segments
from roadpulse.llm.staging import materialise
from roadpulse.llm.suffix_array import SuffixSorter
from roadpulse.llm.units import ByteUnit, Unit, WordUnit
from roadpulse.session import by_key

MIN_MATCH_BYTES = 400
MIN_PASSAGE_WORDS = 51
SHARD_BYTES = 4 << 20
OUTPUT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")
PASSAGE_OUTPUT_COLUMNS = ("n_passage_words", "passage_spans", "passage_free_text")

_MIN_LENGTH = 8
_BYTES_PER_SORT = 1 << 20
_PAIRS_PER_STEP = 1 << 10
_SEGMENT_KEYS = ["shard", "content", "starts"]
# Matches a word with its leading ASCII whitespace, or the trailing whitespace of a text.
_SPACED_WORD = r"\s*\S*"


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = MIN_MATCH_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``kept_bytes``, the UTF-8 text with all repeated ``length``-byte substrings removed.

    Every occurrence is removed, including overlapping ones and repeats within a document. Matches
    never cross document boundaries. Also adds ``n_bytes``, ``n_removed`` and the merged
    ``removed_spans`` as zero-based [start, stop) offsets. A span can split a multi-byte character.

    A passage with short words or different line wrapping can repeat without ``length`` identical
    bytes. If ``passage_words`` is set, the input is also searched for repeated sequences of that
    many words, ignoring whitespace differences. This adds the merged ``passage_spans`` as word
    offsets, ``n_passage_words``, and ``passage_free_text``, which omits those words and their
    leading whitespace. The two searches are independent.

    All input rows are returned, and null text is treated as empty. Ids do not affect the result,
    so they may be null or non-unique. Duplicate rows count as repeats like any other.
    """
    if length < _MIN_LENGTH:
        raise ValueError(
            f"a repeated string has at least {_MIN_LENGTH} bytes, got {length}"
        )
    if passage_words is not None and passage_words < _MIN_LENGTH:
        raise ValueError(
            f"a passage has at least {_MIN_LENGTH} words, got {passage_words}"
        )
    output_columns = (
        OUTPUT_COLUMNS + PASSAGE_OUTPUT_COLUMNS if passage_words else OUTPUT_COLUMNS
    )
    keyed = documents.select(
        columns.pack_row(documents, *output_columns),
        columns.document_key(id_column, text).alias("owner"),
    )
    data = columns.to_utf8_bytes(col("row")[text]).alias("data")
    texts = keyed.select("owner", lit(1).cast("long").alias("copies"), data)
    duplicate_keys = find_duplicate_keys(keyed, ["owner"])
    spans = _repeated_spans(texts, duplicate_keys, ByteUnit, length, shard_bytes)
    if passage_words:
        passages = _repeated_spans(
            texts, duplicate_keys, WordUnit, passage_words, shard_bytes
        )
        spans = materialise(
            spans.join(passages.withColumnRenamed("spans", "passages"), "owner", "full")
        )
    n_bytes = octet_length("data").cast("long")
    kept_bytes = col("kept_bytes")
    cleaned = (
        join_groups(keyed, spans, ["owner"], [], "left", duplicate_keys)
        .select("*", data, coalesce("spans", array()).alias("removed_spans"))
        .withColumn("kept_bytes", _remove_spans(col("data"), col("removed_spans")))
        .withColumns(
            {"n_bytes": n_bytes, "n_removed": n_bytes - octet_length(kept_bytes)}
        )
    )
    if passage_words:
        cleaned = cleaned.withColumns(
            _passage_outputs(col("row")[text], col("passages"))
        )
    return cleaned.select("row.*", *output_columns)


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return substring(data, gap["start"] + 1, gap["stop"] - gap["start"]).cast(
            "string"
        )

    substrings = transform(columns.gaps(spans, octet_length(data)), extract_gap)
    return concat_ws("", substrings).cast("binary")


def _passage_outputs(text: Column, spans: Column) -> dict[str, Column]:
    text, spans = columns.null_to_empty(text), coalesce(spans, array())

    def remove_passages(words: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            indices = columns.index_range(gap["stop"] - gap["start"])
            return concat_ws(
                "", transform(indices, lambda i: get(words, gap["start"] + i))
            )

        return concat_ws("", transform(columns.gaps(spans, size(words)), extract_gap))

    def add_span_length(total: Column, span: Column) -> Column:
        return total + span["stop"] - span["start"]

    cleaned_text = columns.bind_once(
        regexp_extract_all(text, lit(_SPACED_WORD), 0), remove_passages
    )
    return {
        "n_passage_words": aggregate(spans, lit(0).cast("long"), add_span_length),
        "passage_spans": spans,
        "passage_free_text": when(size(spans) > 0, cleaned_text).otherwise(text),
    }


def _repeated_spans(
    texts: DataFrame,
    duplicate_keys: DataFrame,
    unit: Unit,
    length: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the merged ``spans`` of ``length``-unit repeats for each ``owner`` that has any."""
    ngram_sizes = (length // 3, length - length // 12, length)
    match_span = columns.span(col("first"), col("last") + length)
    return materialise(
        _repeated_starts(texts, duplicate_keys, unit, length, ngram_sizes, shard_bytes)
        .groupBy("owner")
        .agg(columns.merge_spans(collect_set(match_span)).alias("spans"))
    )


def _repeated_starts(
    texts: DataFrame,
    duplicate_keys: DataFrame,
    unit: Unit,
    length: int,
    ngram_sizes: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Find the ranges of offsets (``first`` to ``last``) where repeats start, per ``owner``.

    ``texts`` must have the columns ``owner``, ``copies`` and ``data``.
    """
    segments = _filter_shared_shards(
        materialise(split_into_segments(texts, length, ngram_sizes[0], unit))
    )
    representative = F.min(struct("owner", "offset", "size")).alias("sample")
    distinct_segments = materialise(
        aggregate_groups(
            segments, _SEGMENT_KEYS, F.sum("copies").alias("copies"), representative
        )
    )
    document_segments = _group_segments_by_document(
        distinct_segments.drop("group_rows"), shard_bytes
    )
    segment_texts = materialise(
        _extract_segments(
            join_groups(texts, document_segments, ["owner"], [], sizes=duplicate_keys)
        )
    )

    needs_reshard = col("crowded") & lit(len(ngram_sizes) > 1)
    runs = (
        by_key(
            segment_texts.filter(~needs_reshard).select(
                "shard", "owner", "copies", "data"
            ),
            "shard",
        )
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_search_shards, unit=unit, length=length),
            f"{segment_texts.select('owner').schema.toDDL()}, first int, last int",
        )
    )
    if not segment_texts.filter(needs_reshard).isEmpty():
        texts_to_reshard = by_key(
            segment_texts.filter(needs_reshard).select("owner", "copies", "data"),
            "owner",
        )
        empty_duplicate_keys = aggregate_groups(texts_to_reshard, ["owner"]).filter(
            lit(False)
        )
        resharded_runs = _repeated_starts(
            texts_to_reshard,
            empty_duplicate_keys,
            unit,
            length,
            ngram_sizes[1:],
            shard_bytes,
        )
        runs = runs.union(resharded_runs)

    grouped_runs = runs.select("owner.*", struct("first", "last").alias("run")).groupBy(
        *_SEGMENT_KEYS
    )
    segment_runs = grouped_runs.agg(collect_list("run").alias("runs"))
    segment_runs = materialise(
        segment_runs.join(
            distinct_segments.select(*_SEGMENT_KEYS, "group_rows"), _SEGMENT_KEYS
        )
    )
    return (
        join_groups(segments, segment_runs, _SEGMENT_KEYS, ["owner", "start"])
        .select("owner", "start", inline("runs"))
        .selectExpr("owner", "start + first AS first", "start + last AS last")
    )


def _filter_shared_shards(segments: DataFrame) -> DataFrame:
    may_repeat = bool_or(col("periodic") | (col("copies") > 1)).alias("twice")
    shared_shards = (
        aggregate_groups(segments, ["shard"], may_repeat)
        .filter("twice OR group_rows > 1")
        .drop("twice")
    )
    joined = join_groups(
        segments, materialise(shared_shards), ["shard"], ["owner", "start"]
    )
    return materialise(
        joined.select(*_SEGMENT_KEYS, "owner", "start", "copies", "offset", "size")
    )


def _group_segments_by_document(
    distinct_segments: DataFrame, shard_bytes: int
) -> DataFrame:
    """Collect the segments to extract per document, flagging oversized shards as ``crowded``."""
    shard_sizes = aggregate_groups(
        distinct_segments, ["shard"], F.sum("sample.size").alias("load")
    )
    oversized_shards = materialise(shard_sizes.filter(col("load") > shard_bytes))
    is_oversized = isnotnull("load").alias("crowded")
    segment = struct(
        *_SEGMENT_KEYS, "copies", "sample.offset", "sample.size", is_oversized
    )
    return (
        join_groups(distinct_segments, oversized_shards, ["shard"], ["content"], "left")
        .groupBy(col("sample.owner").alias("owner"))
        .agg(collect_list(segment).alias("wanted"))
    )


def _extract_segments(texts: DataFrame) -> DataFrame:
    """Extract each segment in ``wanted`` into one row, even if its source row is duplicated."""
    return (
        texts.select("data", inline("wanted"))
        .withColumn("data", substring("data", col("offset") + 1, col("size")))
        .select(
            "shard", struct(*_SEGMENT_KEYS).alias("owner"), "copies", "crowded", "data"
        )
        .distinct()
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], unit: Unit, length: int
) -> Iterator[pa.RecordBatch]:
    """Search shards for repeats. Matches never cross shards, so small ones are sorted together."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        shard_starts = np.flatnonzero(arrays.run_start_mask(batch["shard"].to_numpy()))
        shard_sizes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy(), shard_starts
        )
        boundaries = np.append(shard_starts, len(batch))
        for chunk in arrays.bounded_slices(shard_sizes, _BYTES_PER_SORT):
            yield _search(
                batch[boundaries[chunk.start] : boundaries[chunk.stop]], unit, length
            )
        arrays.release_memory()


def _search(segments: pa.RecordBatch, unit: Unit, length: int) -> pa.RecordBatch:
    """Find substrings that are in a duplicated segment or equal a suffix array neighbour."""
    units = unit(segments["data"])
    data = units.codes.view(np.uint8)
    offsets = units.offsets
    width = units.codes.itemsize
    counts = np.diff(offsets) - length + 1
    starts = arrays.concat_ranges(offsets[:-1], counts)
    substrings = np.ndarray(
        offsets[-1] - length + 1, f"V{length * width}", data, strides=width
    )
    tails = np.ndarray(
        len(substrings), np.uint64, data, length * width - _MIN_LENGTH, strides=width
    )

    neighbours = np.full(len(substrings), -1, np.int32)
    for suffixes in SuffixSorter(data).buckets(starts * width):
        bucket = suffixes // width
        candidates = np.flatnonzero(~arrays.run_start_mask(tails[bucket]))
        neighbours[bucket[candidates]] = bucket[candidates - 1]

    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[starts] = np.repeat(segments["copies"].to_numpy() > 1, counts)
    matches = _equal_to_neighbour(substrings, neighbours)
    is_repeated[matches] = is_repeated[neighbours[matches]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    first, last = (np.stack([run_starts, run_ends - 1]) - offsets[rows]).astype(
        np.int32
    )
    return pa.record_batch(
        {"owner": segments["owner"].take(rows), "first": first, "last": last}
    )


def _equal_to_neighbour(substrings: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return the indices of substrings that equal their neighbour (-1 means no neighbour).

    Neighbours are known to share their trailing bytes, so a pair that starts one unit after an
    equal pair is also equal and needs no comparison.
    """

    def compare(indices: np.ndarray) -> np.ndarray:
        chunks = np.array_split(indices, len(indices) // _PAIRS_PER_STEP + 1)
        return np.concatenate(
            [substrings[chunk] == substrings[neighbours[chunk]] for chunk in chunks]
        )

    candidates = np.flatnonzero(neighbours >= 0)
    is_run_start = np.ones(len(candidates), bool)
    is_run_start[1:] = (np.diff(candidates) != 1) | (
        np.diff(neighbours[candidates]) != 1
    )
    is_equal = compare(candidates[is_run_start])[np.cumsum(is_run_start) - 1]
    needs_comparison = ~(is_equal | is_run_start)
    is_equal[needs_comparison] = compare(candidates[needs_comparison])
    return candidates[is_equal]
