"""Normalise text chunks and pre-tokenize them into words.

The vocabulary's normaliser and pre-tokenizer define the result, but calling them costs more than
all the BPE merges. Most chunks are *plain*: printable ASCII with no apostrophes and at most one
leading whitespace character. The standard steps normalise such text byte by byte, and word
boundaries depend only on the two adjacent bytes. This allows a fast path based on two lookup
tables, precomputed for all single bytes and byte pairs.
"""

import string
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from reelfit.llm.batches import lengths_to_offsets, to_byte_buffer, segment_sum
from reelfit.llm.words import is_whitespace

_PLAIN_NON_SPACE_CHARS = (
    string.ascii_letters + string.digits + string.punctuation.replace("'", "")
)
_DROPPED, _NOT_PLAIN = -1, -2

# Regex steps that, like ByteLevel, are known to depend only on adjacent byte pairs in plain text:
# collapsing whitespace, and matching contractions, letter runs, single digits and symbol runs.
_PAIRWISE_STEPS = (
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class SplitChunks(NamedTuple):
    """The concatenated normalised bytes of all words, with word and chunk offsets."""

    data: np.ndarray
    word_bounds: np.ndarray
    chunk_bounds: np.ndarray


class WordSplitter:
    """Splits non-empty chunks into words using either lookup tables or the tokenizer's steps."""

    def __init__(
        self, normalizer: Any, pre_tokenizer: Any, tables: tuple[np.ndarray, np.ndarray]
    ):
        self._words_of = _make_split_fn(normalizer, pre_tokenizer)
        self._normal_bytes, self._ends_word = tables
        self._byte_of = np.zeros(0x200, np.uint8)
        self._byte_of[[ord(char) for char in byte_alphabet()]] = np.arange(256)

    def are_plain(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(chunks)
        is_inner_space = is_whitespace(data)
        is_inner_space[offsets[:-1]] = False
        return (
            segment_sum(
                is_inner_space | (self._normal_bytes[data] == _NOT_PLAIN), offsets
            )
            == 0
        )

    def split_plain(self, chunks: pa.Array) -> SplitChunks:
        data, offsets = to_byte_buffer(chunks)
        normalized = self._normal_bytes[data]
        keep_mask = normalized != _DROPPED
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word[data[:-1], data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary[np.append(keep_mask, True)])
        return SplitChunks(
            normalized[keep_mask].astype(np.uint8),
            word_offsets,
            lengths_to_offsets(keep_mask)[offsets],
        )

    def split_any(self, chunks: pa.Array) -> SplitChunks:
        words, first_word_indices = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            words += self._words_of(chunk.decode(errors="replace"))
            first_word_indices.append(len(words))
        data = self._byte_of[np.frombuffer("".join(words).encode("utf-16-le"), "<u2")]
        word_offsets = lengths_to_offsets(list(map(len, words)))
        return SplitChunks(data, word_offsets, word_offsets[first_word_indices])


def byte_alphabet() -> list[str]:
    """Map bytes to characters: printable non-space bytes to themselves, the rest to U+0100 up."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(0x100))
    ]


def build_plain_byte_tables(
    normalizer: Any, pre_tokenizer: Any, steps: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for normalising plain bytes and finding word boundaries between them.

    ``steps`` holds the normaliser and pre-tokenizer configs. If any uses an unrecognised pattern,
    no byte is marked as plain, which disables the fast path.
    """
    normalized_bytes = np.full(256, _NOT_PLAIN, np.int16)
    is_boundary = np.zeros((256, 256), bool)
    if any("pattern" in step and step not in _PAIRWISE_STEPS for step in steps):
        return normalized_bytes, is_boundary
    split_words = _make_split_fn(normalizer, pre_tokenizer)
    alphabet = byte_alphabet()
    words_by_char = {
        char: split_words(char) for char in _PLAIN_NON_SPACE_CHARS + string.whitespace
    }
    for first, words in words_by_char.items():
        normalized_bytes[ord(first)] = alphabet.index(words[0]) if words else _DROPPED
        for second in _PLAIN_NON_SPACE_CHARS:
            is_boundary[ord(first), ord(second)] = (
                split_words(first + second) == words + words_by_char[second]
            )
    return normalized_bytes, is_boundary


def _make_split_fn(normalizer: Any, pre_tokenizer: Any) -> Callable[[str], list[str]]:
    normalize = normalizer.normalize_str if normalizer else str
    return lambda text: [
        word for word, _ in pre_tokenizer.pre_tokenize_str(normalize(text))
    ]
