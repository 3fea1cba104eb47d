"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, sha2, size, to_json

from roadpulse.llm import (
    bpe,
    embedding_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
)
from roadpulse.llm.columns import in_fold
from roadpulse.llm.tables import read_table
from roadpulse.llm.vocabulary import load_vocabulary, read_tokens

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    round_trip = bpe.encode_and_decode("text", load_vocabulary(ranks_path)).alias(
        "coded"
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(btrim(to_json("coded.ids"), lit("[]")), 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges and connected components of same-label vectors with cosine similarity >= 0.93."""
    embeddings = read_table(
        spark, data_dir, "embeddings", "vec_id", "embedding", "label"
    )
    return embedding_dedup.find_near_duplicate_vectors(embeddings)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and an output hash.

    The last three columns report the same for repeated passages of over 50 words, which can be
    shorter than 400 bytes.
    """
    cleaned = substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir),
        passage_words=substring_dedup.MIN_PASSAGE_WORDS,
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
        size("passage_spans").cast("long").alias("n_passages"),
        sha2("passage_free_text", 256).alias("passage_free_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one of five folds held out."""
    held_out = in_fold("doc_id", 0, 5).alias("held_out")
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    profiles = language_id.fit_profiles(documents.filter(~held_out))
    predictions = language_id.with_language(documents, profiles)
    return predictions.select("doc_id", held_out, *language_id.OUTPUT_COLUMNS)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with document- and source-level filter results."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return quality.with_filter_results(
        quality.with_quality_metrics(documents).drop("text")
    ).drop("source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus (two epochs at most)."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    document_stats = mixing.with_size_and_quality(documents).drop("text")
    weights = mixing.round_robin_weights(MIX_WEIGHTS)
    mixed = mixing.mix(document_stats, weights, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, with one of seven folds held out of training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 2, 7)
    )
    return language_model.with_scores(
        documents, ~col("held_out"), read_tokens(ranks_path)
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's repeated runs of three lines or over 50 words, and hash the rest."""
    cleaned = line_dedup.remove_repeated_runs(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        size("removed_runs").cast("long").alias("n_runs"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")
