import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadpulse.llm.queries import repeated_substrings
from roadpulse.llm.substring_dedup import (
    PASSAGE_OUTPUT_COLUMNS,
    remove_repeated_substrings,
)
from roadpulse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_substring_dedup(texts, length):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for data, hashes in zip(encoded, window_hashes):
        duplicate_mask = bytearray(len(data))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def brute_force_passage_dedup(texts, length):
    """For each text, yield the word count and spans of repeated passages, and the remaining text."""
    window_hashes = [
        [hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for text, hashes in zip(texts, window_hashes):
        tokens = re.split(r"(?<=\S)(?=\s)", text or "", flags=re.ASCII)
        duplicate_mask = bytearray(len(tokens))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        kept_text = "".join(
            token for token, masked in zip(tokens, duplicate_mask) if not masked
        )
        yield duplicate_mask.count(b"x"), spans, kept_text


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_difference_cover_generates_all_residues():
    assert set(
        ((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        bytes(700),
        b"ab" * 400 + b"\0" * 70,
        generate_text(7, 60).encode() * 5,
        random.Random(8).randbytes(999),
    ],
    ids=["one byte", "zeros", "periodic", "long ties", "random"],
)
def test_concatenated_buckets_form_suffix_array(text):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    for starts in (np.arange(len(text)), np.arange(0, len(text), 3)):
        suffix_array = np.concatenate(list(sorter.buckets(starts, size=100)))
        assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])


def test_substring_dedup_matches_brute_force_on_edge_cases_and_skewed_shard(spark):
    passage = generate_text(1, 30)
    at_threshold = "".join(map(chr, range(33, 93)))
    too_short = generate_text(2, 20)[:40]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 61,
        "b" * 60,
        "xy" * 40_000,
        f"<{at_threshold}>",
        f"({at_threshold})",
        at_threshold[1:],
    ]
    texts += [
        f"{generate_text(n, 9)} {passage[n % 50 :]} {generate_text(-n, 30)}"
        for n in range(100, 250)
    ]
    texts += [generate_text(3, 40)] * 150
    texts += [
        too_short,
        too_short,
        f"{generate_text(4, 20)}|{generate_text(4, 20)}",
        generate_text(5, 20_000),
    ]
    indexed_df = make_documents_df(spark, texts).toDF("number", "text")
    documents = indexed_df.selectExpr("*", "nullif(number % 3, 0) AS doc_id")
    conflicting_df = with_conflicting_columns(documents, "owner", "data", "n_bytes")
    cleaned = remove_repeated_substrings(conflicting_df, length=60, shard_bytes=500)
    assert collect_sorted_rows(
        cleaned, "number", "data", "n_bytes", "removed_spans", "kept_bytes"
    ) == [
        (index, "mine", *expected)
        for index, expected in enumerate(brute_force_substring_dedup(texts, 60))
    ]


def test_passage_dedup_matches_brute_force_on_edge_cases_and_skewed_shard(spark):
    passage = generate_text(1, 40).split()
    at_threshold = generate_text(2, 24)
    too_short = generate_text(6, 23)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 25,
        "b " * 24,
        "x y " * 40_000,
        too_short,
        too_short,
        f"{at_threshold}s",
    ]
    texts += [
        f"\n {at_threshold}\t\n",
        at_threshold.replace(" ", "\r\n\x0b"),
        at_threshold.replace(" ", "\u00a0"),
    ]
    texts += [
        f"{edge_case} {at_threshold} {edge_case}" for edge_case in EDGE_CASE_TEXTS
    ]
    texts += [
        " ".join([generate_text(n, 9), *passage[n % 20 :], generate_text(n + 500, 30)])
        for n in range(9, 99)
    ]
    texts += [generate_text(3, 40)] * 150
    texts += [
        f"{generate_text(4, 30)} | {generate_text(4, 30)}",
        generate_text(5, 40_000),
        generate_text(5, 35_000),
    ]
    indexed_df = make_documents_df(spark, texts).toDF("number", "text")
    documents = indexed_df.selectExpr("*", "nullif(number % 3, 0) AS doc_id")
    conflicting_df = with_conflicting_columns(documents, "passages", "passage_spans")
    cleaned = remove_repeated_substrings(
        conflicting_df, shard_bytes=1000, passage_words=24
    )
    assert collect_sorted_rows(
        cleaned, "number", "passages", *PASSAGE_OUTPUT_COLUMNS
    ) == [
        (index, "mine", *expected)
        for index, expected in enumerate(brute_force_passage_dedup(texts, 24))
    ]


def test_detects_passage_over_50_words_but_under_400_bytes(spark, tmp_path):
    long = " ".join(f"a{n}" for n in range(51))
    short = " ".join(f"b{n}" for n in range(50))
    wrapped = long.replace("0 ", "0\n")
    texts = [
        f"one {long} two",
        f"three\n{wrapped}\nfour",
        f"five {short}",
        f"{short} six",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_passages = [
        (51, 1, "one two"),
        (51, 1, "three\nfour"),
        (0, 0, texts[2]),
        (0, 0, texts[3]),
    ]
    assert collect_sorted_rows(repeated_substrings(spark, str(tmp_path))) == [
        (
            doc_id,
            len(text),
            0,
            0,
            digest(text),
            word_count,
            span_count,
            digest(kept_text),
        )
        for doc_id, (text, (word_count, span_count, kept_text)) in enumerate(
            zip(texts, expected_passages)
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected_substrings = brute_force_substring_dedup(
        [row["text"] for row in sample_documents], 400
    )
    expected_passages = brute_force_passage_dedup(
        [row["text"] for row in sample_documents], 51
    )
    assert collect_sorted_rows(repeated_substrings(spark, sample_dir)) == [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(byte_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (word_count, len(word_spans), digest(kept_text))
        for row, (size, byte_spans, kept_bytes), (
            word_count,
            word_spans,
            kept_text,
        ) in zip(sample_documents, expected_substrings, expected_passages)
    ]
