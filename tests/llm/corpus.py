"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb

from roadpulse import expected_sql
from roadpulse.llm.columns import WORD_PATTERN
from tests.builders import make_df
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two WORDS ",
    "İstanbul ÉCOLE straße\u00a0nbsp\u2003em\x1cseparator\x85next",
    "日本語のテキスト 🚧🚧 \x00 nul",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return make_df(spark, "doc_id long, text string", list(zip(ids, texts)))


def with_conflicting_columns(documents_df, *names):
    """Add the named columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return documents_df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*names, "a.b")]
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_query_matches_sql(query, spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(expected_sql.load(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, data_dir).toArrow().to_pylist(), expected.to_pylist())
