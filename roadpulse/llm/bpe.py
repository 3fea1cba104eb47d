"""Byte-level BPE of whole texts: encoding, decoding, appending and editing, all without a shuffle.

Each task processes texts in size-bounded slices, pre-tokenises them and deduplicates the pieces.
Pieces are sorted so that each reuses the ``PrefixTable`` entries for the prefix it shares with
the previous one. Token ids match tiktoken's, without special tokens. Null text is treated as
empty, and every row is encoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, lit

from roadpulse.llm.arrays import (
    binary_from_buffers,
    binary_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    concat_lists_by_offsets,
    text_slices,
)
from roadpulse.llm.columns import to_utf8_bytes
from roadpulse.llm.vocabulary import PrefixTable, Vocabulary

_SLICE_BYTES = 6 << 20
_IDS = pa.list_(pa.int32())


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids."""

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _encode_all(texts, vocabulary)

    return bpe_encode(to_utf8_bytes(text))


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Nulls decode to no bytes, and an unknown id raises an error."""
    tokens = pa.array(vocabulary.tokens)

    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, tokens)

    return bpe_decode(_to_id_array(ids))


def encode_and_decode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of a text's token ``ids`` and their ``decoded`` bytes, in one UDF call."""

    @arrow_udf("ids array<int>, decoded binary")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode_all(texts, vocabulary)
        decoded = _decode(ids, pa.array(vocabulary.tokens))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return bpe_round_trip(to_utf8_bytes(text))


def apply_text_edit(
    ids: str | Column,
    start: Column,
    stop: Column,
    text: str | Column,
    vocabulary: Vocabulary,
) -> Column:
    """Return the token ids after replacing the byte range ``[start, stop)`` with ``text``.

    Only the words around the edit are re-encoded, but the result matches ``encode`` on the full
    edited text. Offsets are zero-based and must fall on character boundaries. An offset that is
    null or past the end refers to the end of the text.
    """

    @arrow_udf("array<int>")
    def bpe_edit(
        id_lists: pa.Array, starts: pa.Array, stops: pa.Array, texts: pa.Array
    ) -> pa.Array:
        return _apply_text_edits(
            id_lists, starts.to_numpy(), stops.to_numpy(), texts, vocabulary
        )

    offsets = [coalesce(offset.cast("long"), lit(2**31)) for offset in (start, stop)]
    return bpe_edit(_to_id_array(ids), *offsets, to_utf8_bytes(text))


def append(ids: str | Column, text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the token ids after appending ``text``; see ``apply_text_edit``."""
    return apply_text_edit(ids, lit(None), lit(None), text, vocabulary)


def _to_id_array(ids: str | Column) -> Column:
    return array_compact(coalesce(ids, array()).cast("array<int>"))


def _piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets where a split-pattern match is guaranteed to start, without running the regex.

    These are the start of each text and any space adjacent to a visible ASCII character.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_all(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    chunks = [_encode(chunk, vocabulary) for chunk in text_slices(texts, _SLICE_BYTES)]
    return pa.chunked_array(chunks, _IDS).combine_chunks()


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = binary_to_buffers(texts)
    boundaries = _piece_boundaries(data, offsets)
    words = binary_from_buffers(data, boundaries).dictionary_encode()
    pattern = regex.compile(vocabulary.pattern)
    matches = map(pattern.findall, _to_numpy(words.dictionary.cast(pa.string())))
    word_pieces = pa.array(matches, pa.list_(pa.binary()), size=len(words.dictionary))
    pieces = word_pieces.values.dictionary_encode()
    piece_ids = _encode_pieces(pieces.dictionary, vocabulary)
    word_ids = concat_lists_by_offsets(
        piece_ids.take(pieces.indices), word_pieces.offsets
    )
    return concat_lists_by_offsets(
        word_ids.take(words.indices), np.searchsorted(boundaries, offsets)
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    order = pc.sort_indices(pieces).to_numpy()
    sorted_pieces = pieces.take(order)
    table = PrefixTable(vocabulary)

    def encode_piece(piece: bytes, prefix_length: int) -> list[int]:
        table.truncate(prefix_length)
        table.append(piece[prefix_length:])
        return table.encoding()

    encodings = map(
        encode_piece,
        _to_numpy(sorted_pieces),
        _common_prefix_lengths(sorted_pieces).tolist(),
    )
    return pa.array(encodings, _IDS, size=len(pieces)).take(np.argsort(order))


def _common_prefix_lengths(sorted_values: pa.Array) -> np.ndarray:
    """Return the byte length of the prefix that each value shares with the previous one."""
    data, offsets = binary_to_buffers(sorted_values)
    lengths = np.diff(offsets)
    prefix_lengths = np.zeros(len(sorted_values), np.int64)
    rows, depth = np.arange(1, len(sorted_values)), 0
    while len(rows := rows[np.minimum(lengths[rows], lengths[rows - 1]) > depth]):
        rows = rows[data[offsets[rows] + depth] == data[offsets[rows - 1] + depth]]
        depth += 1
        prefix_lengths[rows] = depth
    return prefix_lengths


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    token_bytes = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
    return pc.binary_join(token_bytes, b"")


def _apply_text_edits(
    ids: pa.Array,
    starts: np.ndarray,
    stops: np.ndarray,
    texts: pa.Array,
    vocabulary: Vocabulary,
) -> pa.ListArray:
    data, offsets = binary_to_buffers(_decode(ids, pa.array(vocabulary.tokens)))
    row_starts, row_ends = offsets[:-1], offsets[1:]
    starts = np.clip(row_starts + starts, row_starts, row_ends)
    stops = np.clip(row_starts + stops, starts, row_ends)
    # A boundary stays valid if the edit changes neither its space nor the two adjacent bytes.
    boundaries = np.concatenate(
        [[-2], _piece_boundaries(data, offsets), [len(data) + 1]]
    )
    left = np.maximum(
        boundaries[np.searchsorted(boundaries, starts - 2, "right") - 1], row_starts
    )
    right = np.minimum(boundaries[np.searchsorted(boundaries, stops + 1)], row_ends)
    edited_spans = [
        data[begin:start].tobytes() + text + data[stop:end].tobytes()
        for begin, start, text, stop, end in zip(
            left, starts, _to_numpy(texts), stops, right
        )
    ]
    new_ids = _encode_all(pa.array(edited_spans, pa.binary()), vocabulary)

    old_ids = ids.flatten().to_numpy()
    token_starts = lengths_to_offsets(np.array(vocabulary.lengths)[old_ids])
    row_starts, left, right, row_ends = np.searchsorted(
        token_starts, [row_starts, left, right, row_ends]
    )
    new_offsets = len(old_ids) + new_ids.offsets.to_numpy()
    range_starts = np.column_stack([row_starts, new_offsets[:-1], right])
    counts = np.column_stack([left, new_offsets[1:], row_ends]) - range_starts
    spliced = np.concatenate([old_ids, new_ids.values])[
        concat_ranges(range_starts.ravel(), counts.ravel())
    ]
    return pa.ListArray.from_arrays(lengths_to_offsets(counts.sum(axis=1)), spliced)
