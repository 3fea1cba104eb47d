"""Word unigram model with add-one smoothing, used as a baseline for language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words,
bounded in number and length, are sent to the tasks. Most tokens, including all hot keys, are then
resolved with a map-side lookup, and only the rare words need a join.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log10, when

from roadpulse.llm.arrays import release_memory, text_slices
from roadpulse.llm.columns import null_to_empty
from roadpulse.llm.staging import materialise

MAX_FREQUENT_WORDS = 1 << 18
OUTPUTS = ("n_tokens", "n_known", "train_tokens", "base_score")
LOOKUP_SCHEMA = (
    "struct<n_tokens long, n_known long, log_counts double, rare array<string>>"
)
WORD_SLICE_BYTES = 8 << 20
MAX_KEY_LENGTH = 48

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""


class EncodedWords(NamedTuple):
    """Dictionary-encoded, ASCII-lowercased words, where ``numbers`` indexes into ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        # Replace empty strings with null so they split into no words instead of one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.values.dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
        )


class FrequentWords(NamedTuple):
    """Map-side lookup table of frequent word counts. ``ends`` is the end-of-text token count."""

    words: pa.Array
    counts: pa.Array
    ends: int

    def find(self, words: pa.Array) -> pa.Array:
        """Return each word's index in the lookup table, or null if it is missing."""
        return pc.index_in(_word_keys(words), self.words)

    def look_up(self, texts: EncodedWords, lookup_indices: pa.Array) -> pa.StructArray:
        """Return each text's frequent-word totals and rare words as a ``LOOKUP_SCHEMA`` struct."""
        words, word_ids, offsets = texts
        counts = self.counts.take(lookup_indices).fill_null(-1).to_numpy()
        token_log_counts = np.log10(np.maximum(counts, 0) + 1).take(word_ids)
        unknown_positions = np.flatnonzero(token_log_counts == 0)
        rare_positions = unknown_positions[counts[word_ids[unknown_positions]] < 0]
        lengths = np.diff(offsets).astype(np.int64)
        log_counts = np.full(len(lengths), math.log10(self.ends + 1))
        log_counts[lengths > 0] += np.add.reduceat(
            token_log_counts, offsets[:-1][lengths > 0]
        )
        rare_words = _word_keys(words.take(word_ids[rare_positions]))
        fields = {
            "n_tokens": lengths + 1,
            "n_known": lengths
            - np.diff(unknown_positions.searchsorted(offsets))
            + (self.ends > 0),
            "log_counts": log_counts,
            "rare": pa.ListArray.from_arrays(
                rare_positions.searchsorted(offsets), rare_words
            ),
        }
        return pa.record_batch(fields).to_struct_array()


class UnigramModel:
    """Unigram model fitted on the rows where ``is_training`` is true."""

    def __init__(
        self,
        documents: DataFrame,
        is_training: Column,
        text: str = "text",
        frequent_words: int = MAX_FREQUENT_WORDS,
    ):
        texts = documents.select(
            null_to_empty(text).alias("text"), is_training.eqNullSafe(True)
        )
        self._counts = materialise(
            texts.mapInArrow(_count_words, "word string, seen long, trained long")
            .groupBy("word")
            .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
        )
        train_count = col("trained")
        end_count = F.sum(when(col("word") == _END_TOKEN, train_count))
        totals = self._counts.agg(
            F.sum(train_count), count_if(train_count > 0), end_count
        ).first()
        self.tokens, self.distinct, end_count = (total or 0 for total in totals)
        top_words = self._counts.filter(col("seen") > self._rare_limit(frequent_words))
        columns = top_words.select("word", "trained").toArrow().columns
        self.frequent = FrequentWords(
            *[column.combine_chunks() for column in columns], end_count
        )

    def _rare_limit(self, frequent_words: int) -> int:
        """Return the lowest count threshold (>= 1) exceeded by at most ``frequent_words`` words.

        A top-k sort would send that many words from every partition to one task. The histogram is
        small, since n tokens have fewer than sqrt(2n) distinct counts.
        """
        histogram = (
            self._counts.groupBy("seen")
            .count()
            .toArrow()
            .sort_by([("seen", "descending")])
        )
        cutoff_index = np.cumsum(histogram["count"]).searchsorted(
            frequent_words, "right"
        )
        return (
            histogram["seen"][cutoff_index].as_py()
            if cutoff_index < len(histogram)
            else 1
        )

    def scores(self, lookup_results: DataFrame) -> DataFrame:
        """Compute the ``OUTPUTS`` columns for each ``serial``.

        The input must be materialised, with a unique ``serial`` and lookup structs in ``words``.
        """
        rare_counts = (
            lookup_results.select("serial", explode("words.rare").alias("word"))
            .join(self._counts.filter("trained > 0"), "word")
            .select("serial", lit(0), lit(1), log10(col("trained") + 1))
        )
        sum_columns = ("n_tokens", "n_known", "log_counts")
        log_denominator = math.log10(self.tokens + self.distinct + 1)
        return (
            lookup_results.select("serial", *[f"words.{name}" for name in sum_columns])
            .union(rare_counts)
            .groupBy("serial")
            .agg(*[F.sum(name).alias(name) for name in sum_columns])
            .withColumn("train_tokens", lit(self.tokens).cast("long"))
            .withColumn(
                "base_score", col("log_counts") - col("n_tokens") * log_denominator
            )
            .select("serial", *OUTPUTS)
        )


def _word_keys(words: pa.Array) -> pa.Array:
    """Replace very long words with a hash, tab-prefixed so it cannot collide with a real word."""
    is_long = pc.greater(pc.binary_length(words), MAX_KEY_LENGTH)
    long_words = words.filter(is_long).cast(pa.binary()).to_pylist()
    digests = [
        f"\t{hashlib.blake2b(word, digest_size=16).hexdigest()}" for word in long_words
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (_count_batch(*batch.columns) for batch in batches)
    release_memory()


def _count_batch(texts: pa.Array, is_training: pa.Array) -> pa.RecordBatch:
    tables = []
    for weight, mask in enumerate((pc.invert(is_training), is_training)):
        for chunk in text_slices(texts.filter(mask), WORD_SLICE_BYTES):
            words, word_ids, _ = EncodedWords.of(chunk)
            counts = np.append(np.bincount(word_ids, minlength=len(words)), len(chunk))
            keys = pa.concat_arrays(
                [_word_keys(words), pa.array([_END_TOKEN], words.type)]
            )
            tables.append(
                pa.table({"word": keys, "seen": counts, "trained": weight * counts})
            )
    partial_counts = pa.concat_tables(tables)
    words = partial_counts["word"].combine_chunks().dictionary_encode()
    sums = {
        name: np.bincount(words.indices, partial_counts[name]).astype(np.int64)
        for name in ("seen", "trained")
    }
    return pa.record_batch({"word": words.dictionary, **sums})
