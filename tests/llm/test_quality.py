import random
from collections import Counter

import numpy as np
import pytest

from roadpulse.llm.quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    with_quality_metrics,
    with_filter_results,
)
from roadpulse.llm.queries import host_quality
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(10)
    texts = [*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, "x\n \n \nx\nx \n<#>"]
    texts += ["spam\n" * 50_000, generate_text(0, 50_000)]
    texts += ["".join(rng.choices(["a ", "b\n", "A\t", "$ "], k=n)) for n in range(150)]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(make_documents_df(spark, texts), "n_words", "row")
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "row", *METRIC_COLUMNS) == [
        (doc_id, "mine", *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(11)
    doc_counts = rng.integers(1, 40, 20_000)
    observed_rates = (
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))) / doc_counts
    )
    hosts_df = make_df(
        spark,
        "documents long, observed double",
        zip(doc_counts.tolist(), observed_rates.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_low_quality_host_is_rejected_only_with_enough_documents(spark, either_join):
    good_text = generate_text(1, 20)
    bad_text = "too short"
    rows = [
        (f"site{n}", text) for n in range(30) for text in [good_text] * 9 + [bad_text]
    ]
    rows += [(f"https://WWW.spam.example/{n}", bad_text) for n in range(180)]
    rows += [
        ("http://spam.example/ok", good_text),
        ("unlucky", good_text),
        *[("unlucky", bad_text)] * 2,
    ]
    rows += [(None, good_text), *[(None, None)] * 20]
    documents_df = make_df(spark, "source string, text string", rows)
    documents_df = with_conflicting_columns(documents_df, "host", "kept")
    actual = collect_sorted_rows(
        with_filter_results(with_quality_metrics(documents_df)),
        "source",
        "text",
        "kept",
    )
    assert Counter(actual) == Counter(
        (source, text, text == good_text and "spam" not in str(source))
        for source, text in rows
    )


def test_rejects_low_quality_documents_from_accepted_host(spark):
    # Both low-quality examples are synthetic.
    symbol_heavy = f"{generate_text(1, 20)} {'#$%&' * 10}"
    duplicate_lines = "\n".join(f"{generate_text(seed, 5)}\nmenu" for seed in range(6))
    texts = [
        symbol_heavy,
        duplicate_lines,
        *[generate_text(seed, 20) for seed in range(10)],
    ]
    rows = [(source, text) for source in ("site", None) for text in texts]
    result_df = with_filter_results(
        with_quality_metrics(make_df(spark, "source string, text string", rows))
    )
    assert set(collect_sorted_rows(result_df, "base_failed", "host_rejected")) == {
        (False, False)
    }
    assert Counter(collect_sorted_rows(result_df, "source", "text", "kept")) == Counter(
        (source, text, text not in (symbol_heavy, duplicate_lines))
        for source, text in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [("only", generate_text(1, 20))]], ids=["empty", "one row"]
)
def test_handles_too_few_hosts_to_fit_prior(spark, rows):
    result_df = with_filter_results(
        with_quality_metrics(make_df(spark, "source string, text string", rows))
    )
    assert collect_sorted_rows(result_df, "kept") == [(True,)] * len(rows)


def test_sample_matches_reference_sql(spark, sample_dir):
    corpus.assert_query_matches_sql(host_quality, spark, sample_dir)
