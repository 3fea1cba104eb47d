from collections import Counter
from itertools import groupby
from zlib import crc32

import pytest

from roadpulse.llm.language_id import fit_profiles, with_language
from roadpulse.llm.queries import language_predictions
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"


def profile(text, size):
    runs = groupby((text or "").lower(), str.isalpha)
    words = [f" {''.join(letters)} " for is_word, letters in runs if is_word]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest(text, profiles, size, penalty):
    def out_of_place_distance(ngram, lang_profile):
        return (
            abs(lang_profile.index(ngram) - ngrams.index(ngram))
            if ngram in lang_profile
            else penalty
        )

    ngrams = profile(text, size)
    if not ngrams:
        return "und", 0
    distance, language = min(
        (sum(out_of_place_distance(ngram, lang_profile) for ngram in ngrams), lang)
        for lang, lang_profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (penalty * len(ngrams)))


def test_profiles_and_distances_match_brute_force(spark):
    train_texts = {
        "aa": generate_text(1, 60_000),
        "bb": "Ünï xyz-zy 日本 " * 9,
        "cc": "Ünï xyz-zy 日本 " * 9,
    }
    rows = [
        *zip(train_texts.values(), train_texts),
        (None, "dd"),
        ("12", "ee"),
        ("q", None),
    ]
    profiles = fit_profiles(make_df(spark, SCHEMA, rows), size=50)
    assert profiles == {lang: profile(text, 50) for lang, text in train_texts.items()}

    texts = [
        *EDGE_CASE_TEXTS,
        "42 + ½",
        "ZYX",
        generate_text(2, 30),
        generate_text(3, 300) + " xyz" * 70_000,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "guess"
    )
    result_df = with_language(documents_df, profiles, size=20)
    assert collect_sorted_rows(result_df, "doc_id", "guess", "lang_pred", "score") == [
        (doc_id, "mine", *nearest(text, profiles, 20, 50))
        for doc_id, text in enumerate(texts)
    ]


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(
        with_language(make_documents_df(spark, ["a"]), profiles)
    ) == [(0, "a", "und", 0)]
    assert with_language(make_documents_df(spark, []), {"aa": ["a"]}).collect() == []


def test_sample_held_out_accuracy(spark, sample_dir, sample_documents):
    predictions = collect_sorted_rows(language_predictions(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (row["doc_id"], crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in sample_documents
    ]
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(predictions, sample_documents)
        if row[1]
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert all(0 <= score <= 1 for *_, score in predictions)
