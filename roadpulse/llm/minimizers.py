"""Split texts into segments whose suffixes belong to the same shard of a suffix array.

The minimizer of a string is its smallest n-gram hash. Equal strings have equal minimizers, and
adjacent windows usually do too. A run of consecutive start positions can therefore be shuffled to
its shard as a single segment instead of one copy per suffix (Li et al., 2013).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from roadpulse.llm.arrays import bounded_slices, release_memory, run_start_mask
from roadpulse.llm.units import ByteUnit, Unit

_BYTES_PER_SLICE = 1 << 20
_STARTS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT_SCHEMA = "start int, shard long, content long, starts int, periodic boolean, offset int, size int"


def split_into_segments(
    texts_df: DataFrame, length: int, ngram_size: int, unit: Unit = ByteUnit
) -> DataFrame:
    """Replace the binary ``data`` column with one row per segment.

    Each window of ``length`` units belongs to exactly one segment. A segment covers ``starts``
    consecutive windows beginning at ``start``. ``shard`` is their minimizer, ``content`` is a hash
    of the segment's units, and ``periodic`` is true if the minimizer occurs more than once.
    ``offset`` and ``size`` are in bytes; all other lengths and positions are in units.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            units = unit(batch["data"])
            hashes, offsets = units.hashes(), units.offsets
            # One byte per unit is enough for partitioning, since full units are compared within each shard.
            data = hashes.astype(np.uint8, copy=False)
            chunk_starts = range(0, len(data) - length + 1, _STARTS_PER_CHUNK)
            if not chunk_starts:
                continue
            chunks = [
                _segment_chunk(data, offsets, chunk_start, length, ngram_size)
                for chunk_start in chunk_starts
            ]
            row_indices, starts, counts, minimizers, is_periodic = map(
                np.concatenate, zip(*chunks)
            )
            hash_view = memoryview(hashes)
            ends = starts + counts + length - 1
            segments = map(
                hash_view.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            content_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, segments), np.uint64
            )
            byte_offsets, byte_sizes = units.locate(row_indices, starts, ends).astype(
                np.int32
            )
            source_rows = batch.drop_columns("data").take(row_indices)
            yield pa.record_batch(
                {
                    **dict(zip(source_rows.schema.names, source_rows.columns)),
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "shard": minimizers.view(np.int64),
                    "content": content_hashes.view(np.int64),
                    "starts": counts.astype(np.int32),
                    "periodic": is_periodic,
                    "offset": byte_offsets,
                    "size": byte_sizes,
                }
            )

    return texts_df.mapInArrow(
        segment_batches, f"{texts_df.drop('data').schema.toDDL()}, {_SEGMENT_SCHEMA}"
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["data"]).to_numpy(), _BYTES_PER_SLICE
        ):
            yield batch[row_slice]
        release_memory()


def _segment_chunk(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    length: int,
    ngram_size: int,
) -> tuple[np.ndarray, ...]:
    hashes = _ngram_hashes(
        data[chunk_start : chunk_start + _STARTS_PER_CHUNK + length - 1], ngram_size
    )
    # Store each n-gram's position in the low bits so that the minimum also gives the argmin.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_minima = _reduce_windows(
        tagged_hashes, 1, length - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
    )

    chunk_end = chunk_start + len(window_minima)
    text_offsets = offsets[
        slice(*np.searchsorted(offsets, [chunk_start, chunk_end + length]))
    ]
    text_boundaries = (
        np.concatenate([text_offsets, text_offsets - length + 1]) - chunk_start
    )
    is_run_start = run_start_mask(window_minima)
    is_run_start[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(window_minima))]
    ] = True
    starts = chunk_start + np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=chunk_end)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[row_indices + 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    row_indices = row_indices[in_bounds]

    minimizers = hashes[window_minima[starts - chunk_start] & position_mask]
    group_starts = np.flatnonzero(
        run_start_mask(minimizers) | run_start_mask(row_indices)
    )
    is_periodic = np.diff(group_starts, append=len(minimizers)) > 1
    return (
        row_indices[group_starts],
        starts[group_starts],
        np.add.reduceat(counts, group_starts),
        minimizers[group_starts],
        is_periodic,
    )


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return _reduce_windows(
        hashes,
        width,
        ngram_size,
        lambda a, b, step: a * (_HASH_MULTIPLIER + 2 * step) + b,
    )


def _reduce_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Grow sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling.

    The two windows combined in the last step may overlap.
    """
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:], step)
        width = width + step
    return values
