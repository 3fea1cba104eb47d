"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's top n-grams in descending order of frequency. The out-of-place distance
between a document and a language is the sum of the n-gram rank differences between their profiles.
N-grams have one to three characters and come from lowercased, space-padded runs of letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from roadpulse.llm.arrays import run_start_mask, text_slices
from roadpulse.llm.columns import null_to_empty, pack_row
from roadpulse.operators.ranking import top_per_group

LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
UNDETERMINED = "und"
OUTPUT_COLUMNS = ("lang_pred", "score")

# Maps each language to its n-grams in descending order of frequency.
Profiles = Mapping[str, Sequence[str]]

# An n-gram is packed into one integer, with its first character in the highest bits.
_SHIFTS = (42, 21, 0)
_SPACE = ord(" ")
_CHUNK_CHARACTERS = 1 << 18
_SLICE_BYTES = 4 << 20


def fit_profiles(
    documents: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> Profiles:
    """Build a profile of the top ``size`` n-grams for each language, breaking ties by code point.

    Rows with a null language or no letters are ignored. Only the profiles are collected to the driver.
    """
    labelled_df = documents.select(
        col(language_column).alias("language"), col(text_column).alias("text")
    )
    counts_df = (
        labelled_df.dropna()
        .mapInArrow(_count_by_language, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked_df = top_per_group(counts_df, ["language"], [desc("count"), "gram"], size)
    profiles = {}
    for language, _, ngram in sorted(
        ranked_df.select("language", "rank", "gram").collect()
    ):
        profiles.setdefault(language, []).append(_unpack_ngram(ngram))
    return profiles


def with_language(
    documents: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_PROFILE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add the nearest language as ``lang_pred``, using the top ``size`` n-grams of the full text.

    An n-gram missing from a language profile incurs the maximum penalty. ``score`` is
    ``1 - distance / max_distance``. Ties are broken by language name in code point order. The result
    is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` is empty.
    """
    languages = sorted(profiles)
    max_penalty = max([size, *map(len, profiles.values())])
    packed_profiles = [
        np.array([_pack_ngram(ngram) for ngram in profiles[lang]], np.int64)
        for lang in languages
    ]
    vocabulary = np.unique(np.concatenate([[np.iinfo(np.int64).max], *packed_profiles]))
    # The last entry is a sentinel for unknown n-grams. The default rank always incurs the maximum penalty.
    ranks = np.full((len(languages), len(vocabulary)), 2 * max_penalty, np.int32)
    for language_ranks, ngrams in zip(ranks, packed_profiles):
        language_ranks[np.searchsorted(vocabulary, ngrams)] = np.arange(len(ngrams))

    def predict_language(text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[
            np.sort(-counts << 32 | np.arange(len(ngrams)))[:size] & 0xFFFFFFFF
        ]
        indices = np.searchsorted(vocabulary, top_ngrams)
        indices[vocabulary[indices] != top_ngrams] = -1
        distances = np.minimum(
            np.abs(ranks[:, indices] - np.arange(len(top_ngrams))), max_penalty
        ).sum(axis=1)
        best_index = distances.argmin()
        return languages[best_index], 1 - distances[best_index] / (
            max_penalty * len(top_ngrams)
        )

    @arrow_udf("lang_pred string, score double")
    def identify_languages(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([predict_language(text.as_py()) for text in texts], result_type)

    prediction = identify_languages(null_to_empty(text_column)).alias("guess")
    return documents.select(pack_row(documents, *OUTPUT_COLUMNS), prediction).select(
        "row.*", "guess.*"
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in text_slices(texts, _SLICE_BYTES):
                ngrams, counts = _count_ngrams(" ".join(text_slice.to_pylist()))
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed n-grams in ascending order, along with their counts."""
    padded = f" {text.lower()}  "
    chunk_counts = [
        np.unique(
            _extract_ngrams(padded[start : start + _CHUNK_CHARACTERS + 2]),
            return_counts=True,
        )
        for start in range(0, len(padded) - 2, _CHUNK_CHARACTERS)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    sort_order = np.argsort(ngrams)
    group_starts = np.flatnonzero(run_start_mask(ngrams[sort_order]))
    return ngrams[sort_order[group_starts]], np.add.reduceat(
        counts[sort_order], group_starts
    )


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Return the chunk's packed n-grams, excluding those that start in its last two characters."""
    characters = np.frombuffer(chunk.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE).astype(np.int64)
    unigrams = code_points[:-2] << _SHIFTS[0]
    bigrams = unigrams | code_points[1:-1] << _SHIFTS[1]
    first_mask = is_letter[:-2]
    second_mask = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams[first_mask],
            bigrams[first_mask | second_mask],
            (bigrams | code_points[2:])[second_mask],
        ]
    )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(packed_ngram: int) -> str:
    return "".join(chr(packed_ngram >> shift & 0x1FFFFF) for shift in _SHIFTS).rstrip(
        "\0"
    )
