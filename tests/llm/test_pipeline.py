from collections import Counter

import corpus_pipeline
from roadpulse.llm.staging import materialise
from roadpulse.llm.vocabulary import read_tokens
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def iter_stage_outputs(spark, documents_df):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        documents_df = materialise(stage(spark, documents_df, "unused"))
        yield documents_df


def test_each_stage_processes_previous_stage_output(spark):
    footer = "\nhome\nabout\nlegal"
    original = generate_text(1, 3000)
    clean_texts = {n: generate_text(n, 40) for n in range(10, 40)}
    texts = {
        1: original,
        2: f"{original} more",
        3: generate_text(3, 40) + footer,
        4: generate_text(4, 40) + footer,
    }
    texts |= {
        5: texts[3],
        6: "buy it now " * 20,
        **clean_texts,
        **dict(enumerate(EDGE_CASE_TEXTS, 50)),
    }
    rows = [
        (n, text, None, [None, "a"][n % 2], len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(99, 40), None, None, None)]
    conflicting_cols = (
        "row kept size quality n_words kept_text copies epoch coded".split()
    )
    documents_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), *conflicting_cols
    )
    filtered_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        iter_stage_outputs(spark, documents_df)
    )

    for stage_df in (filtered_df, line_deduped_df, doc_deduped_df, mixed_df):
        assert stage_df.dtypes == documents_df.dtypes
        assert set(collect_sorted_rows(stage_df, *conflicting_cols)) == {
            ("mine",) * len(conflicting_cols)
        }
    assert [n for n, in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        1,
        1,
        2,
        3,
        4,
        5,
        *clean_texts,
    ]
    assert [n for n, in collect_sorted_rows(line_deduped_df, "doc_id")] == [
        None,
        1,
        1,
        2,
        3,
        4,
        *clean_texts,
    ]
    assert (4, generate_text(4, 40), len(generate_text(4, 40))) in collect_sorted_rows(
        line_deduped_df, "doc_id", "text", "n_chars"
    )
    assert [n for n, in collect_sorted_rows(doc_deduped_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        *clean_texts,
    ]
    assert set(Counter(collect_sorted_rows(mixed_df, "doc_id")).values()) == {1, 2}
    tokens = read_tokens()
    decoded = [
        (n, b"".join(tokens[token_id] for token_id in ids).decode())
        for n, ids in collect_sorted_rows(encoded_df, "doc_id", "token_ids")
    ]
    assert decoded == collect_sorted_rows(mixed_df, "doc_id", "text")


def test_removes_shared_long_line_from_later_document(spark):
    shared_line = generate_text(1, 60)
    unique_lines = [generate_text(seed, 80) for seed in range(2, 6)]
    texts = [
        f"{unique_lines[0]}\n{shared_line}\n{unique_lines[1]}",
        f"{unique_lines[2]}\n{shared_line}\n{unique_lines[3]}",
    ]
    rows = [(n, text, None, "a", len(text)) for n, text in enumerate(texts)]
    _, line_deduped_df, doc_deduped_df, mixed_df, _ = iter_stage_outputs(
        spark, make_df(spark, SCHEMA, rows)
    )

    expected = {
        (n, text, len(text))
        for n, text in enumerate([texts[0], f"{unique_lines[2]}\n{unique_lines[3]}"])
    }
    for stage_df in (line_deduped_df, doc_deduped_df, mixed_df):
        assert (
            set(collect_sorted_rows(stage_df, "doc_id", "text", "n_chars")) == expected
        )


def test_every_stage_handles_empty_input(spark):
    assert [
        stage_df.count()
        for stage_df in iter_stage_outputs(spark, make_df(spark, SCHEMA, []))
    ] == [0] * 5


def test_every_stage_handles_all_null_rows(spark):
    nulls_df = make_df(spark, SCHEMA, [(None,) * 5] * 2)
    counts = [
        len(stage(spark, nulls_df, "unused").collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert counts == [0, 2, 1, 0, 2]


def test_sample_output_tokens_round_trip(spark, sample_dir, sample_documents):
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "round_trip_ok"
    )
    assert all(round_trip_ok for _, round_trip_ok in encoded)
    assert (
        len(sample_documents) / 2
        < len(set(encoded))
        < len(sample_documents)
        < len(encoded)
    )
