"""Pre-tokenization regex that splits text into the pieces BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# The pre-tokenization pattern for the BPE rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CODE_POINTS = sys.maxunicode + 1


@cache
def matching_pattern() -> str:
    """Adapt ``SPLIT_PATTERN`` so the ``regex`` module uses tiktoken's letter and number classes.

    The two libraries use different Unicode versions. A newly added letter in one is treated as a
    symbol by the other, which would change the split boundaries and therefore the token ids.
    """
    characters = (
        np.arange(_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        regex_members = set("".join(regex.findall(f"{category}+", characters)))
        mismatched = regex_members ^ _tiktoken_category_members(category, characters)
        # Invert category membership only for characters that the libraries classify differently.
        pattern = pattern.replace(
            category, f"[^{category}~~{_negated_char_class(mismatched)}]"
        )
    return f"(?V1){pattern}"


def _tiktoken_category_members(category: str, characters: str) -> set[str]:
    """Return the characters that tiktoken assigns to a Unicode category.

    Without merges, tiktoken returns just the bytes that its pattern matches.
    """
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    return set(bytes(encoding.encode_ordinary(characters)).decode())


def _negated_char_class(characters: set[str]) -> str:
    """Build a character class that matches everything except ``characters``.

    Ranges are in ascending order so that most input characters match the first one.
    """
    is_included = np.ones(_CODE_POINTS, bool)
    is_included[list(map(ord, characters))] = False
    ranges = np.flatnonzero(np.diff(is_included, prepend=False, append=False)).reshape(
        -1, 2
    )
    return "[{}]".format(
        "".join(rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in ranges)
    )
