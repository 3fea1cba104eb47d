import pytest
from pyspark.sql.functions import lit

from roadpulse.llm.unigram import UnigramModel
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(
    "room, expected",
    [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (4, "abcd"), (100, "abcd")],
)
def test_frequent_words_respect_size_limit_without_splitting_ties(
    spark, room, expected
):
    documents = make_documents_df(spark, ["a a a a b b b c c c d d e"])
    frequent = UnigramModel(documents, lit(True), frequent_words=room).frequent
    assert sorted(frequent.words.to_pylist()) == list(expected)
