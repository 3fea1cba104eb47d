"""A Bloom filter on join keys, used to avoid shuffling rows that cannot match."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from roadpulse.operators.joins import get_broadcast_threshold
from roadpulse.scratch import checkpoint

_WORDS_PER_BLOCK = 64
_KEYS_PER_BLOCK = 256
_BITS_PER_KEY = 4
# Size of a block's words plus the overhead of its row and hash table entry.
_BYTES_PER_BLOCK = 640


class KeyBloomFilter:
    """A blocked Bloom filter for key sets too large to broadcast, using about two bytes per key.

    The filter's size is capped at the session's broadcast threshold. Exceeding its capacity only
    raises the false positive rate. An exact join must follow to remove false positives.
    """

    def __init__(self, keys: DataFrame):
        self._hash = xxhash64(
            *[col(field.name).cast(field.dataType) for field in keys.schema]
        )
        max_blocks = get_broadcast_threshold(keys.sparkSession) // _BYTES_PER_BLOCK
        self._size = min(max_blocks, max(1, math.ceil(keys.count() / _KEYS_PER_BLOCK)))
        self._blocks = checkpoint(self._blocks_of(keys)) if self._size > 0 else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        if self._blocks is None:
            return df, df.filter(lit(False))
        block_index, word_index, mask = self._address(self._hash)
        probed = df.join(broadcast(self._blocks), block_index == col("_block"), "left")
        may_match = col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
        candidates = probed.filter(may_match)
        unmatched = probed.filter(~may_match)
        return candidates.drop("_block", "_words"), unmatched.drop("_block", "_words")

    def _blocks_of(self, keys: DataFrame) -> DataFrame:
        block_index, word_index, mask = self._address(col("_hash"))
        words_by_index = map_from_entries(collect_list(struct("_word", "_bits")))
        words = transform(
            sequence(lit(0), lit(_WORDS_PER_BLOCK - 1)),
            lambda index: coalesce(try_element_at("_used", index), lit(0)),
        )
        return (
            keys.select(self._hash.alias("_hash"))
            .withColumn("_block", block_index)
            .repartition("_block")
            .groupBy("_block", word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
            .groupBy("_block")
            .agg(words_by_index.alias("_used"))
            .select("_block", words.alias("_words"))
        )

    def _address(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Derive a key's block index, word index and bitmask from separate bits of its hash."""
        word_index, *bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(1 + _BITS_PER_KEY)
        )
        bits = [
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in bit_offsets
        ]
        block_index = shiftrightunsigned(key_hash, 6 * (1 + _BITS_PER_KEY)) % self._size
        return (
            block_index,
            word_index,
            reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
        )
