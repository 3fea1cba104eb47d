import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from roadpulse.llm import unigram
from roadpulse.llm.attention import TransformerConfig, Transformer
from roadpulse.llm.language_model import TrainingConfig, tokenise, train, with_scores
from roadpulse.llm.queries import language_model_scores
from roadpulse.llm.vocabulary import read_tokens
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

VOCAB_SIZE = 12


@pytest.fixture
def model():
    """Return a tiny transformer with random float64 weights."""
    model = Transformer(
        np.array([900, 0, 5, 80, 70, 3, 2, 0, 40, 1, 1, 6, 9]),
        TransformerConfig(4, 5, 6, 3),
    )
    normal = np.random.default_rng(14).normal
    model.weights = {
        name: normal(0, 0.5, weight.shape) for name, weight in model.weights.items()
    }
    return model


def make_batches(model, sequences, size):
    offsets = np.cumsum([0, *map(len, sequences)])
    return model.batches(
        *model.lay_out(np.array(sum(sequences, []), int), offsets), size
    )


def compute_token_scores(model, sequences, size=8):
    return np.concatenate(
        [model.evaluate(*batch)[0] for batch in make_batches(model, sequences, size)]
    )


def encode_subword_ids(spark, texts):
    documents_df = make_documents_df(spark, texts)
    tokenised = tokenise(
        "text", read_tokens(), unigram.UnigramModel(documents_df, lit(True)).frequent
    )
    return [
        ids
        for _, ids in collect_sorted_rows(
            documents_df.select("doc_id", tokenised["ids"])
        )
    ]


def compute_unigram_scores(texts, train_mask):
    tokens = [
        [word.encode().lower() for word in words_of(text)] + ["end"] for text in texts
    ]
    counts = Counter(
        token for row, is_train in zip(tokens, train_mask) if is_train for token in row
    )
    total = counts.total()
    for row in tokens:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in row
        )
        yield len(row), sum(token in counts for token in row), total, pytest.approx(
            score
        )


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 5, 9]
    suffixes = [[token] for token in range(VOCAB_SIZE)] + [[]]
    probs = [
        2 ** compute_token_scores(model, [prefix + suffix])[len(prefix)]
        for suffix in suffixes
    ]
    assert sum(probs) == pytest.approx(1)


def test_each_token_is_scored_once_using_only_its_context_window(model):
    sequence = np.random.default_rng(15).integers(VOCAB_SIZE, size=900).tolist()
    scores = compute_token_scores(model, [[7, 7], [], sequence], size=500)[4:]
    assert len(scores) == len(sequence) + 1
    for i in (0, 3, 4, 5, 6, 7, 380, 381, 499, 899):
        window_scores = compute_token_scores(model, [sequence[max(0, i - 5) : i + 1]])
        assert scores[i] == pytest.approx(window_scores[-2])


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_scores_are_finite_with_extreme_weights(model):
    model.weights = {
        name: (30 * weight).astype(np.float32) for name, weight in model.weights.items()
    }
    scores = compute_token_scores(model, [list(range(VOCAB_SIZE)) * 5])
    assert np.isfinite(scores).all() and scores.max() < 1e-5


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(16)
    (batch,) = make_batches(
        model, [rng.integers(VOCAB_SIZE, size=450).tolist(), [2]], 1000
    )
    gradients = model.evaluate(*batch, learn=True)[1]
    for name, weight in model.weights.items():
        direction = rng.normal(size=weight.shape)
        losses = []
        for step in (1e-7, -2e-7, 1e-7):
            weight += step * direction
            losses.append(-model.evaluate(*batch)[0].sum())
        rows, gradient = gradients[name]
        finite_difference = (losses[0] - losses[1]) / 2e-7
        assert (gradient * direction[rows]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        ), name


def test_unigram_scores_are_exact_when_most_words_require_a_join(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "x" * 500,
        "X" * 500,
        *(generate_text(n % 9, n) for n in range(60)),
    ]
    documents_df = make_documents_df(spark, texts)
    unigram_model = unigram.UnigramModel(
        documents_df, col("doc_id") % 3 > 0, frequent_words=5
    )
    tokenised = tokenise("text", read_tokens(), unigram_model.frequent)
    scores_df = unigram_model.scores(
        documents_df.select("doc_id", tokenised["words"]).toDF("serial", "words")
    )
    expected = compute_unigram_scores(
        texts, [doc_id % 3 for doc_id in range(len(texts))]
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, *row) for doc_id, row in enumerate(expected)
    ]


def test_subword_ids_decode_to_normalised_words(spark):
    tokens = read_tokens()
    texts = [*EDGE_CASE_TEXTS, "one", "é" * 1000, "é" * 1000]
    for packed_ids, text in zip(encode_subword_ids(spark, texts), texts, strict=True):
        decoded = b"".join(
            tokens[token_id] for token_id in np.frombuffer(packed_ids, "<u2")
        )
        assert (
            decoded == "".join(f" {word}" for word in words_of(text)).encode().lower()
        )


def test_attention_learns_dependencies_beyond_previous_token(spark):
    correct = ["red and then one", "blue and then two"]
    swapped = ["red and then two", "blue and then one"]
    texts = [
        *correct,
        *swapped,
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *correct * 3000,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "score", "serial"
    )
    three_shard_config = TrainingConfig(shard_tokens=(10_000, 10_000))
    scored_df = with_scores(
        documents_df, when(col("doc_id") > 11, True), read_tokens(), three_shard_config
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "ids", "score")
    assert len(actual) == len(texts)
    assert all(ids == "mine" and -1e7 < score < 0 for _, ids, score in actual)
    assert min(actual[0][2], actual[1][2]) > max(actual[2][2], actual[3][2]) + 1


def test_tree_aggregation_of_weights_matches_flat_average(spark):
    sequences = np.random.default_rng(17).integers(
        VOCAB_SIZE, size=(200, 30), dtype="<u2"
    )
    examples_df = make_df(
        spark, "key string, ids binary", [("", ids.tobytes()) for ids in sequences]
    )
    tree_model, flat_model = (
        train(
            examples_df,
            VOCAB_SIZE,
            TrainingConfig(round_ends=(1.0,), shard_tokens=(300, 300), fan_in=fan_in),
        )
        for fan_in in (2, 1000)
    )
    assert flat_model.weights["classes"][:, 0].any()
    for name, weight in flat_model.weights.items():
        assert tree_model.weights[name] == pytest.approx(weight, abs=1e-5), name


@pytest.mark.parametrize("texts", [[], [None]], ids=["empty", "nothing to learn"])
def test_token_distribution_is_uniform_without_training_data(spark, texts):
    tokens = read_tokens()
    scored_df = with_scores(make_documents_df(spark, texts), lit(False), tokens)
    uniform_score = pytest.approx(-math.log10(len(tokens) + 1))
    assert collect_sorted_rows(scored_df) == [
        (0, 1, 0, 0, 0.0, uniform_score, 1)
    ] * len(texts)


def test_model_outperforms_subword_frequency_baseline_on_held_out_texts(
    spark, sample_dir, sample_documents
):
    texts = [row["text"] for row in sample_documents]
    train_mask = [
        crc32(str(row["doc_id"]).encode()) % 7 != 2 for row in sample_documents
    ]
    actual = collect_sorted_rows(language_model_scores(spark, sample_dir))
    assert [row[1:6] for row in actual] == [
        (not is_train, *row)
        for is_train, row in zip(train_mask, compute_unigram_scores(texts, train_mask))
    ]

    counts = np.unique_counts(
        np.frombuffer(b"".join(encode_subword_ids(spark, texts)), "<u2")
    ).counts
    baseline_score = np.average(np.log10(counts / counts.sum()), weights=counts)
    total_score, n_subwords = np.sum([row[6:] for row in actual if row[1]], axis=0)
    assert total_score / n_subwords > baseline_score + 0.4
