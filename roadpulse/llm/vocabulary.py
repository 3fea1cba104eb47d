"""Byte-level BPE vocabulary and an encoder that uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
i.e. re-encodes to the same pair (van Antwerpen and Neubeck, 2024). So among the tokens that end a
byte prefix, exactly one is compatible with the last token of the preceding bytes. Storing that
token for every prefix gives the encodings of all prefixes, and appending or removing a byte leaves
the other entries unchanged.
"""

from __future__ import annotations

import base64
import os
from functools import cache

from roadpulse.llm.splitting import matching_pattern

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_BYTE_TOKENS = [bytes([value]) for value in range(256)]
_NO_TOKEN = -1


def read_tokens(ranks_path: str | None = None) -> list[bytes]:
    """Read a rank file's tokens in ID order. Defaults to ``RANKS_FILE`` in ``TOKENIZER_DIR``."""
    with open(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
    ) as lines:
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


@cache
def load_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    return Vocabulary(read_tokens(ranks_path))


class Vocabulary:
    """BPE vocabulary. ``tokens`` lists the 256 bytes in any order, then merged tokens by rank."""

    def __init__(self, tokens: list[bytes]):
        if sorted(tokens[: len(_BYTE_TOKENS)]) != _BYTE_TOKENS:
            raise ValueError("the first 256 tokens must be the single bytes")
        self.tokens = tokens
        self.pattern = matching_pattern()
        self.lengths = [len(token) for token in tokens]
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        token_to_id = {token: rank for rank, token in enumerate(tokens)}
        for rank in range(len(_BYTE_TOKENS), len(tokens)):
            self._halves[rank] = self._last_merge(tokens[rank], rank, token_to_id)
            self._merges[self._halves[rank]] = rank
        # Map each token prefix to the tokens that are suffixes of it, longest first.
        self.endings = {
            prefix: [
                token_to_id[prefix[i:]]
                for i in range(len(prefix))
                if prefix[i:] in token_to_id
            ]
            for prefix in {
                token[: i + 1] for token in tokens for i in range(len(token))
            }
        }

    def _last_merge(
        self, token: bytes, rank: int, token_to_id: dict[bytes, int]
    ) -> tuple[int, int]:
        for split in range(1, len(token)):
            left = token_to_id.get(token[:split], rank)
            right = token_to_id.get(token[split:], rank)
            if left < rank > right and self.compatible(left, right):
                return left, right
        raise ValueError(f"token {rank} is not a merge of two earlier tokens")

    def compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-token merge has priority."""
        no_merge_rank = rank_limit = len(self.tokens)
        while self._merges.get((left, right), no_merge_rank) >= rank_limit:
            if left < len(_BYTE_TOKENS) > right:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixTable:
    """Track the last token of each prefix of a byte string, supporting append and truncate."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._compatible = cache(vocabulary.compatible)
        self._last = [_NO_TOKEN]
        # For each input prefix, its longest suffix that is a prefix of some token.
        self._stems = [b""]

    def append(self, data: bytes) -> None:
        suffix_tokens = self._vocabulary.endings
        lengths = self._vocabulary.lengths
        last_tokens = self._last
        suffixes = self._stems
        compatible = self._compatible
        suffix = suffixes[-1]
        for byte in data:
            suffix += _BYTE_TOKENS[byte]
            while (candidates := suffix_tokens.get(suffix)) is None:
                suffix = suffix[1:]
            for token in candidates:
                prev_token = last_tokens[-lengths[token]]
                if prev_token == _NO_TOKEN or compatible(prev_token, token):
                    break
            last_tokens.append(token)
            suffixes.append(suffix)

    def truncate(self, length: int) -> None:
        del self._last[length + 1 :], self._stems[length + 1 :]

    def encoding(self) -> list[int]:
        ids = []
        last_tokens = self._last
        lengths = self._vocabulary.lengths
        end = len(last_tokens) - 1
        while end:
            ids.append(token := last_tokens[end])
            end -= lengths[token]
        return ids[::-1]
