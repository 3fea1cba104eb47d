"""Score texts with a causal self-attention model that is trained on the corpus itself.

Texts are tokenised once and materialised. Training runs for one epoch using iterative parameter
mixing (McDonald, Hall and Mann, 2010): in each round, every shard of that round's documents runs
gradient descent from the same weights, and the weight deltas are averaged. A failed task recomputes
only its own shard, and at most a few copies of the weights are collected to the driver.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from roadpulse.llm import arrays, unigram
from roadpulse.llm.attention import SparseRMSProp, TransformerConfig, Transformer
from roadpulse.llm.columns import null_to_empty, pack_row
from roadpulse.llm.groups import aggregate_groups
from roadpulse.llm.staging import materialise
from roadpulse.llm.unigram import (
    MAX_KEY_LENGTH,
    WORD_SLICE_BYTES,
    FrequentWords,
    EncodedWords,
)
from roadpulse.operators.joins import find_hot_keys
from roadpulse.session import default_parallelism

OUTPUT_COLUMNS = (*unigram.OUTPUTS, "score", "n_subwords")

# Pre-tokenise into one piece per word, including its leading space. Very long words are split.
_PIECE_PATTERN = " [^ ]{0,64}|[^ ]{1,64}"
_TOKEN_ID_DTYPE = np.dtype("<u2")
_SLICE_BYTES = 1 << 19
_SCORING_BATCH = 1 << 15
_SHUFFLE_KEY_RANGE = 1 << 30
_NUM_REDUCERS = 4
_WEIGHT_DELTA_SCHEMA = "tokens long, places array<int>, changes array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for distributed training.

    ``round_ends`` are the cumulative fractions of documents after which shard weights are averaged.
    Early rounds are short so that shards learn a common representation before the longer rounds.
    The learning rate decays to zero over the epoch. ``batch_tokens`` and ``shard_tokens`` are
    (min, max) bounds: a large corpus gets more shards, and a small one gets smaller batches so that
    each shard runs ``min_steps`` steps. Deltas are averaged by tree reduction, ``fan_in`` at a time.
    """

    shape: TransformerConfig = TransformerConfig()
    round_ends: tuple[float, ...] = (0.03, 0.25, 1.0)
    learning_rate: float = 0.04
    batch_tokens: tuple[int, int] = (64, 16_384)
    shard_tokens: tuple[int, int] = (1 << 19, 1 << 24)
    min_steps: int = 300
    fan_in: int = 64
    seed: int = 0

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError(f"a task averages at least two changes, got {self.fan_in}")


def with_scores(
    documents: DataFrame,
    is_training: Column,
    tokens: list[bytes],
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then replace the text with ``OUTPUT_COLUMNS``.

    Each text is modelled as its ASCII-lowercased words followed by an end-of-sequence (EOS) token.
    ``score`` is its log10 probability under the attention model, over ``n_subwords`` ids from the
    byte-level vocabulary ``tokens``. ``base_score`` is its log10 probability under a word unigram
    model with add-one smoothing, over ``n_tokens`` tokens, of which ``n_known`` occur among the
    ``train_tokens`` training tokens.

    All input rows are preserved. Null text is treated as empty and contains only EOS. Rows where
    ``is_training`` is null are scored but not trained on. Training rows are not deduplicated. With
    no training rows, all ids are equally likely.
    """
    unigram_model = unigram.UnigramModel(documents, is_training, text_column)
    tokenised_df = documents.select(
        pack_row(documents, text_column, *OUTPUT_COLUMNS),
        is_training.alias("training"),
        tokenise(text_column, tokens, unigram_model.frequent).alias("read"),
    )
    row_id = monotonically_increasing_id().alias("serial")
    staged_df = materialise(tokenised_df.select("row", "training", "read.*", row_id))
    model = train(training_examples(staged_df.filter("training")), len(tokens), config)
    num_subwords = (octet_length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long") + 1
    scored_df = staged_df.withColumns(
        {"score": log10_probability("ids", model), "n_subwords": num_subwords}
    )
    return scored_df.join(unigram_model.scores(staged_df), "serial").select(
        "row.*", *OUTPUT_COLUMNS
    )


def tokenise(
    text_column: str | Column, tokens: list[bytes], frequent_words: FrequentWords
) -> Column:
    """Return a struct of word lookup results (``words``) and packed two-byte subword ``ids``.

    Frequent words are encoded once on the driver, so tasks only encode the remaining words.
    """
    if len(tokens) > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError(f"{len(tokens)} token ids do not fit two bytes")
    cached_encodings = _SubwordEncoder(tokens).spell(frequent_words.words)

    def tokenise_slice(texts: pa.Array, encoder: _SubwordEncoder) -> pa.StructArray:
        words = EncodedWords.of(texts)
        indices = frequent_words.find(words.distinct)
        # Very long frequent words are stored only as digests, so they must be encoded again.
        is_long = pc.binary_length(words.distinct).to_numpy() > MAX_KEY_LENGTH
        encoding_indices = np.where(is_long, -1, indices.fill_null(-1))
        cache_misses = np.flatnonzero(encoding_indices < 0)
        encoding_indices[cache_misses] = len(cached_encodings) + np.arange(
            len(cache_misses)
        )
        encodings = pa.concat_arrays(
            [cached_encodings, encoder.spell(words.distinct.take(cache_misses))]
        )
        packed_ids, offsets = arrays.binary_to_buffers(
            encodings.take(encoding_indices).take(words.numbers)
        )
        fields = [
            frequent_words.look_up(words, indices),
            arrays.binary_from_buffers(packed_ids, offsets[words.offsets]),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "ids"])

    @arrow_udf(f"words {unigram.LOOKUP_SCHEMA}, ids binary")
    def tokenise_batch(texts: pa.Array) -> pa.Array:
        encoder = _SubwordEncoder(tokens)
        chunks = arrays.text_slices(texts, WORD_SLICE_BYTES)
        return pa.concat_arrays([tokenise_slice(chunk, encoder) for chunk in chunks])

    return tokenise_batch(null_to_empty(text_column))


class _SubwordEncoder:
    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._lengths = np.array([len(token) for token in tokens])
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def spell(self, words: pa.Array) -> pa.Array:
        """Encode each word, prefixed with a space, as packed subword ids."""
        text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        token_ids = np.array(self._encoding.encode_ordinary(text), _TOKEN_ID_DTYPE)
        word_offsets = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        token_offsets = arrays.lengths_to_offsets(
            self._lengths[token_ids]
        ).searchsorted(word_offsets)
        return arrays.binary_from_buffers(
            token_ids, _TOKEN_ID_DTYPE.itemsize * token_offsets
        )


def training_examples(staged_df: DataFrame) -> DataFrame:
    """Select ``ids`` from a materialised DataFrame, with ``row`` cast to a string as the ``key``.

    Hot keys are salted with ``serial`` so that heavily duplicated rows do not skew a single shard.
    """
    row_string = col("row").cast("string")
    hashed_df = staged_df.withColumn("digest", xxhash64(row_string))
    hot_keys_df = broadcast(
        materialise(find_hot_keys(aggregate_groups(hashed_df, ["digest"]), ["digest"]))
    )
    salted_key = concat_ws(
        " ", row_string, when(isnotnull("group_rows"), col("serial"))
    )
    return hashed_df.join(hot_keys_df, "digest", "left").select(
        salted_key.alias("key"), "ids"
    )


def train(
    examples_df: DataFrame,
    vocabulary_size: int,
    config: TrainingConfig = TrainingConfig(),
) -> Transformer:
    """Train on all ``ids`` of a materialised DataFrame. ``key`` spreads duplicates across shards."""
    token_counts = np.zeros(vocabulary_size + 1, np.int64)
    count = partial(_count_token_ids, size=len(token_counts))
    partial_counts_df = examples_df.select("ids").mapInArrow(count, "id long, n long")
    for token_id, count in partial_counts_df.groupBy("id").agg(F.sum("n")).collect():
        token_counts[token_id] = count
    model = Transformer(token_counts, config.shape, config.seed)
    total_tokens = int(token_counts.sum())

    min_shard_tokens, max_shard_tokens = config.shard_tokens
    parallelism = max(
        1,
        min(
            default_parallelism(examples_df.sparkSession),
            total_tokens // min_shard_tokens,
        ),
    )
    num_shards = parallelism * (1 + total_tokens // (max_shard_tokens * parallelism))
    batch_size = int(
        np.clip(total_tokens // (num_shards * config.min_steps), *config.batch_tokens)
    )
    shuffle_key = (
        pmod(xxhash64(lit(config.seed), "key", "ids"), lit(_SHUFFLE_KEY_RANGE))
        / _SHUFFLE_KEY_RANGE
    )
    average_deltas = partial(_average_deltas, size=len(_flatten_weights(model)))
    for round_start, round_end in pairwise((0.0, *config.round_ends)):
        train_shard = partial(
            _train_shard, model=model, batch=batch_size, rate=config.learning_rate
        )
        deltas_df = (
            examples_df.select(shuffle_key.alias("ticket"), "ids")
            .filter((col("ticket") >= round_start) & (col("ticket") < round_end))
            .repartition(num_shards, "ticket")
            .sortWithinPartitions("ticket")
            .mapInArrow(train_shard, _WEIGHT_DELTA_SCHEMA)
        )
        for num_reducers in _tree_levels(num_shards, config.fan_in):
            deltas_df = deltas_df.repartition(num_reducers).mapInArrow(
                average_deltas, _WEIGHT_DELTA_SCHEMA
            )
        for mean_delta in average_deltas(materialise(deltas_df).toArrow().to_batches()):
            _apply_delta(model, *_read_delta(mean_delta, 0))
    return model


def _tree_levels(num_shards: int, fan_in: int) -> Iterator[int]:
    """Yield the task count for each level of a tree reduction with about ``fan_in`` deltas per task."""
    num_tasks = num_shards
    while (num_tasks := math.ceil(num_tasks / fan_in)) > _NUM_REDUCERS:
        yield num_tasks
    yield min(num_shards, _NUM_REDUCERS)


def log10_probability(ids_column: str | Column, model: Transformer) -> Column:
    """Return the log10 probability of packed subword ids plus EOS, scoring each token exactly once."""

    def score_slice(packed_ids: pa.Array) -> np.ndarray:
        token_ids, offsets = _unpack_ids(packed_ids)
        batches = model.batches(*model.lay_out(token_ids, offsets), _SCORING_BATCH)
        log2_probs = np.concatenate([model.evaluate(*batch)[0] for batch in batches])
        sequence_starts = offsets[:-1] + np.arange(len(packed_ids))
        return np.add.reduceat(
            log2_probs, sequence_starts, dtype=np.float64
        ) * np.log10(2)

    @arrow_udf("double")
    def score_batch(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [*map(score_slice, arrays.text_slices(packed_ids, _SLICE_BYTES))]
            )
        )

    return score_batch(ids_column)


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.binary_to_buffers(packed_ids)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _count_token_ids(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for chunk in arrays.text_slices(batch["ids"], _SLICE_BYTES):
            counts += np.bincount(_unpack_ids(chunk)[0], minlength=size)
    yield pa.record_batch({"id": np.arange(size), "n": counts}).filter(counts > 0)


def _train_shard(
    batches: Iterator[pa.RecordBatch], model: Transformer, batch: int, rate: float
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the model on one shard and yield its weight delta.

    The shuffle key (``ticket``) also measures progress through the epoch for learning rate decay.
    """
    initial_weights = _flatten_weights(model)
    model = copy.deepcopy(model)
    optimiser, num_tokens = SparseRMSProp(model), 0
    for record_batch in batches:
        byte_lengths = pc.binary_length(record_batch["ids"]).to_numpy()
        for row_slice in arrays.bounded_slices(byte_lengths, _SLICE_BYTES):
            stream, positions = model.lay_out(
                *_unpack_ids(record_batch["ids"][row_slice])
            )
            minibatches = list(model.batches(stream, positions, batch))
            first_key, last_key = record_batch["ticket"][row_slice].to_numpy()[[0, -1]]
            for minibatch, progress in zip(
                minibatches, np.linspace(first_key, last_key, len(minibatches))
            ):
                optimiser.step(
                    model.evaluate(*minibatch, learn=True)[1],
                    rate * float(1 - progress),
                )
            num_tokens += len(positions)
    if num_tokens:
        yield _to_sparse_delta(num_tokens, _flatten_weights(model) - initial_weights)


def _average_deltas(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    total_tokens, weighted_sum = 0, np.zeros(size)
    for batch in batches:
        for row_index, num_tokens in enumerate(batch["tokens"].to_pylist()):
            indices, deltas = _read_delta(batch, row_index)
            weighted_sum[indices] += np.float64(num_tokens) * deltas
            total_tokens += num_tokens
    if total_tokens:
        yield _to_sparse_delta(total_tokens, weighted_sum / total_tokens)


def _to_sparse_delta(tokens: int, deltas: np.ndarray) -> pa.RecordBatch:
    """Encode only the non-zero deltas, so a shard sends nothing for token ids it did not see."""
    indices = np.flatnonzero(deltas).astype(np.int32)
    row = {
        "tokens": tokens,
        "places": indices,
        "changes": deltas[indices].astype(np.float32),
    }
    return pa.RecordBatch.from_pylist([row])


def _read_delta(batch: pa.RecordBatch, row_index: int) -> list[np.ndarray]:
    return [batch[name][row_index].values.to_numpy() for name in ("places", "changes")]


def _flatten_weights(model: Transformer) -> np.ndarray:
    return np.concatenate([tensor.ravel() for tensor in model.weights.values()])


def _apply_delta(model: Transformer, indices: np.ndarray, deltas: np.ndarray) -> None:
    flat_weights = _flatten_weights(model)
    flat_weights[indices] += deltas
    for tensor in model.weights.values():
        tensor[...], flat_weights = (
            flat_weights[: tensor.size].reshape(tensor.shape),
            flat_weights[tensor.size :],
        )
