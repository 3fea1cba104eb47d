"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from roadpulse.llm import bpe, line_dedup, mixing, quality, simhash
from roadpulse.llm.columns import has_word, to_utf8_bytes, pack_row
from roadpulse.llm.queries import MIX_BUDGET_SHARE, MIX_MAX_EPOCHS, MIX_WEIGHTS
from roadpulse.llm.staging import materialise
from roadpulse.llm.tables import read_table, repartition_small_scan
from roadpulse.llm.vocabulary import load_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have null text, fail a quality rule or come from a low-quality source."""
    metrics_df = quality.with_quality_metrics(
        docs.select(pack_row(docs), "source", "text")
    ).drop("text")
    return quality.with_filter_results(metrics_df).filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents that become blank as a result.

    A duplicate run is removed if it has at least three lines or over 50 words, which also covers
    single-line paragraphs. ``n_chars`` is recomputed for modified text. All other rows, including
    those with null text, are unchanged.
    """
    packed_df = docs.select(pack_row(docs, "text"), "doc_id", "text")
    deduplicated_df = line_dedup.remove_repeated_runs(packed_df)
    is_modified = col("n_removed_lines") > 0
    row = col("row")
    text = col("kept_text")
    updates = {
        "text": text,
        "n_chars": when(is_modified, length(text)).otherwise(row["n_chars"]),
    }
    return deduplicated_df.filter(~is_modified | has_word(text)).select(
        *[updates.get(name, row[name]).alias(name) for name in docs.columns]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source approximates its target size."""
    packed_df = docs.select(pack_row(docs), "doc_id", "source", "text")
    metrics_df = mixing.with_size_and_quality(packed_df).drop("text")
    weights = mixing.round_robin_weights(MIX_WEIGHTS)
    mixed_df = mixing.mix(metrics_df, weights, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS)
    return mixing.explode_epochs(mixed_df).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that it round-trips. Null text has no tokens."""
    encoded = bpe.encode_and_decode("text", load_vocabulary()).alias("coded")
    return docs.select("doc_id", "source", "text", encoded).select(
        "doc_id",
        "source",
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == to_utf8_bytes("text")).alias("round_trip_ok"),
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materialising each output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        result = materialise(stage(spark, docs, data_dir))
        docs = repartition_small_scan(result)
    return result
