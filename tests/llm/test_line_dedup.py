import random

import pytest

from roadpulse.llm.line_dedup import remove_repeated_runs
from roadpulse.llm.queries import repeated_line_runs
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_line_dedup(texts, run_length):
    """Yield the number of removed lines and the deduplicated text for each input text."""
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if words_of(line)]
        for width in range(1, run_length + 1):
            for start in range(len(non_blank) - width + 1):
                window = tuple(
                    lines[line_no] for line_no in non_blank[start : start + width]
                )
                if window in seen and (
                    width == run_length or len(words_of(" ".join(window))) > 50
                ):
                    removed.update(
                        range(non_blank[start], non_blank[start + width - 1] + 1)
                    )
                seen.add(window)
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield len(removed), text and kept_text


@pytest.mark.parametrize("run", [1, 3, 5])
def test_removes_only_duplicate_runs_after_first_occurrence(spark, run):
    rng = random.Random(run)
    texts = [
        *EDGE_CASE_TEXTS,
        "same\n" * 20_000,
        "\n".join(map(str, range(20_000))),
        "7\n8\n\n9\nx",
    ]
    texts += [
        "\n".join(rng.choices([*"abcdefg", "", " "], k=n % 25)) for n in range(200)
    ]
    texts += [f"own {n}\nhome\nabout\nshop\nhelp\nlegal" for n in range(200)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "lines", "document", "kept_text"
    )
    deduped_df = remove_repeated_runs(documents_df, run)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "lines", "n_removed_lines", "kept_text"
    ) == [
        (doc_id, "mine", *expected)
        for doc_id, expected in enumerate(brute_force_line_dedup(texts, run))
    ]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_line_count(spark):
    long_line = generate_text(1, 51)
    at_limit = generate_text(2, 50)
    first = generate_text(3, 25)
    second = generate_text(4, 26)
    two_lines = f"{first}\n{second}"
    too_short = f"{first}\n{generate_text(5, 25)}"
    originals = [f"head\n{long_line}\ntail", at_limit, two_lines, too_short]
    cases = [(text, text) for text in originals] + [
        (f"before\n{long_line}\nafter", "before\nafter"),
        (f"own\n{long_line}\n\ntail", "own"),
        (f"head\n\n{long_line}\n\ntail\nend", "end"),
        (long_line, ""),
        (two_lines, ""),
        (f"top\n{first}\n \n{second}", "top"),
        (
            f"{generate_text(6, 60)}\nmiddle\n{generate_text(6, 60)}",
            f"{generate_text(6, 60)}\nmiddle",
        ),
        *[(text, text) for text in (at_limit, too_short, f"{second}\n{first}")],
    ]
    deduped_df = remove_repeated_runs(
        make_documents_df(spark, [text for text, _ in cases])
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "kept_text") == list(
        enumerate(expected for _, expected in cases)
    )


@pytest.mark.parametrize("run", [3, 5])
def test_merges_runs_of_long_and_short_lines(spark, run):
    rng = random.Random(run)
    lines = [
        "",
        " ",
        *[
            generate_text(n_words, n_words)
            for n_words in (1, 2, 3, 12, 17, 25, 26, 50, 51, 80)
        ],
    ]
    texts = ["\n".join(rng.choices(lines, k=n % 15)) for n in range(300)]
    texts += [f"own {n}\n{text}" for n, text in enumerate(texts[:60])]
    deduped_df = remove_repeated_runs(make_documents_df(spark, texts), run)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_removed_lines", "kept_text"
    ) == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(brute_force_line_dedup(texts, run))
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    documents_df = make_documents_df(spark, ["a\nb\nc"] * 4, ids=[None, 5, 5, 9])
    actual = collect_sorted_rows(
        remove_repeated_runs(documents_df), "doc_id", "removed_runs"
    )
    assert actual == [(None, [(0, 3)]), (5, []), (5, []), (9, [(0, 3)])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    corpus.assert_query_matches_sql(repeated_line_runs, spark, sample_dir)
