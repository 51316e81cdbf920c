"""Split text into the pre-tokens that byte-level BPE encodes independently.

Split patterns use character classes for letters, numbers and whitespace, which vary with the regex
engine's Unicode version. Rank files are built for tiktoken, so each class is expanded to the code
point ranges it matches in tiktoken. This also lets Python's faster built-in engine run the pattern.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import tiktoken

from squadbook.llm.arrays import run_offsets

# The pre-tokenisation pattern published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_BMP_CODE_POINT = 0xFFFF
_SURROGATES = range(0xD800, 0xE000)

# Matches an escape sequence or a bracketed set. Group 1 captures those that are character classes.
_CHARACTER_CLASS_PATTERN = re.compile(
    r"(\\[pP]\{\w+\}|\\[sSdDwW]|\[(?:\\.|[^\]\\])+\])|\\."
)


@dataclass(frozen=True)
class Splitter:
    """A split pattern for the Basic Multilingual Plane (``basic``) and all of Unicode (``full``).

    The regex engine checks non-BMP ranges one by one, so they are omitted for BMP-only text,
    which is the common case.
    """

    basic: re.Pattern
    full: re.Pattern

    @classmethod
    def of(cls, pattern: str = SPLIT_PATTERN) -> "Splitter":
        """Compile a pattern in tiktoken syntax. It must have no capturing groups or nested sets."""
        return cls(
            _compile_pattern(pattern, _MAX_BMP_CODE_POINT),
            _compile_pattern(pattern, sys.maxunicode),
        )

    def split(self, text: str) -> list[str]:
        """Return the pre-tokens of ``text`` in order."""
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic if is_bmp else self.full).findall(text)


@cache
def _compile_pattern(pattern: str, last: int) -> re.Pattern:
    """Compile ``pattern`` for text with no code points above ``last``."""
    compiled = re.compile(
        _CHARACTER_CLASS_PATTERN.sub(
            lambda m: _expand_character_class(m[1], last) if m[1] else m[0], pattern
        )
    )
    if compiled.groups:
        raise ValueError("A split pattern must have no capturing groups.")
    return compiled


def _expand_character_class(character_class: str, last: int) -> str:
    """Expand a character class into explicit code point ranges, up to and including ``last``."""
    code_points = np.delete(np.arange(last + 1, dtype="<u4"), _SURROGATES)
    # With one token per byte and no merges, the token ids are the UTF-8 bytes of the matched text.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "members",
        pat_str=character_class,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    matched_text = bytes(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    matched_points = np.frombuffer(matched_text.encode("utf-32-le"), "<u4")
    offsets = run_offsets(matched_points - np.arange(len(matched_points)))
    endpoints = zip(
        matched_points[offsets[:-1]], matched_points[offsets[1:] - 1], strict=True
    )
    escaped_ranges = "".join(rf"\U{low:08x}-\U{high:08x}" for low, high in endpoints)
    return f"[{escaped_ranges}]" if escaped_ranges else r"[^\s\S]"
