import hashlib
import random

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from roadpulse.llm import bpe
from roadpulse.llm.queries import bpe_round_trip
from roadpulse.llm.splitting import SPLIT_PATTERN
from roadpulse.llm.vocabulary import PrefixTable, Vocabulary, load_vocabulary
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r'sd.7aé語🚧\u00a0\u2003\x1c\x85",
    "  ",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]


def generate_random_text(rng, max_fragments=30):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def make_reference_encoder(pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(load_vocabulary().tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_prefix_table_matches_tiktoken_after_truncate_and_append():
    rng = random.Random(1)
    encode_unsplit = make_reference_encoder(r"[\s\S]+")
    table, text = PrefixTable(load_vocabulary()), ""
    for _ in range(2000):
        text = text[: rng.randint(max(0, len(text) - 5), len(text))]
        table.truncate(len(text))
        assert table.encoding() == encode_unsplit(text)
        suffix = "".join(rng.choices("aaaeetthn .0", k=rng.randint(0, 5)))
        table.append(suffix.encode())
        text += suffix
        assert table.encoding() == encode_unsplit(text)


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary([*(bytes([value]) for value in range(256)), b"abc"])


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(2)
    encode = make_reference_encoder()
    vocabulary = load_vocabulary()
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_000,
        " " * 5000,
        generate_text(0, 100_000),
        "x\n ",
        "y",
        "one",
    ]
    texts += [generate_random_text(rng) for _ in range(1000)]
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "decoded") == [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(spark):
    runs = regex.findall(r"\p{L}+|\p{N}+|\p{Cn}+", "".join(map(chr, range(0x110000))))
    characters = [character for run in runs for character in {*run[::200], run[-1]}]
    texts = [f"a{character}'s 1{character}2 .{character}!" for character in characters]
    encoded_df = make_documents_df(spark, texts).select(
        "doc_id", bpe.encode("text", load_vocabulary())
    )
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(map(make_reference_encoder(), texts))
    )


def test_incremental_edits_and_appends_match_full_reencoding(spark):
    rng = random.Random(3)
    encode = make_reference_encoder()
    vocabulary = load_vocabulary()
    rows, expected = [], []
    for row_id in range(1000):
        old, new = generate_random_text(rng), generate_random_text(rng, 3)
        start, stop = sorted(rng.randint(0, len(old)) for _ in range(2))
        rows.append(
            (
                row_id,
                encode(old),
                len(old[:start].encode()),
                len(old[:stop].encode()),
                new,
            )
        )
        expected.append(
            (row_id, encode(old[:start] + new + old[stop:]), encode(old + new))
        )
    rows.append((1000, None, None, None, None))
    edits_df = make_df(
        spark, "number int, ids array<int>, start int, stop int, new string", rows
    )
    edited_ids = bpe.apply_text_edit(
        "ids", col("start"), col("stop"), "new", vocabulary
    )
    result_df = edits_df.select(
        "number", edited_ids, bpe.append("ids", "new", vocabulary)
    )
    assert collect_sorted_rows(result_df) == [*expected, (1000, [], [])]


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, [])
        .select(bpe.encode_and_decode("text", load_vocabulary()))
        .collect()
        == []
    )


def test_sample_digests_match_reference(spark, sample_dir, sample_documents):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder()
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row in sample_documents
        for ids in [encode(row["text"])]
    ]
