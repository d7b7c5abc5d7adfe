"""Vectorized tokenization and word shingling for a batch of texts, using flat arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from reelfit.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    run_starts,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Text ``i`` spans the bytes from ``text_bounds[i]`` to ``text_bounds[i + 1]`` and the words from
    ``bounds[i]`` to ``bounds[i + 1]``. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = to_byte_buffer(texts)
        is_word_byte = ~is_whitespace(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(text_values, self.counts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = from_byte_buffer(self.data, offsets)
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        encoded = self.encoded()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles, in order, and their per-text offsets.

        A text with at least one word but fewer than ``size`` yields one shingle of all its words.
        """
        n_words = len(self.starts)
        padded = np.append(self.hashes(), np.zeros(size, np.uint64))
        remaining = self.per_word(self.bounds[1:]) - np.arange(n_words)
        hashes = combine_hashes(
            padded[k : k + n_words] * (remaining > k) for k in range(size)
        )
        is_complete = remaining >= self.per_word(np.minimum(self.counts, size))
        return hashes[is_complete], lengths_to_offsets(is_complete)[self.bounds]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on their order."""
    combined = np.zeros(1, np.uint64)
    for hashes in hash_arrays:
        combined = (combined ^ hashes) * _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers for ``count`` universal multiply-shift hash functions."""
    multipliers = [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of an array, returning the values and new offsets."""
    sorted_values = values.copy()
    for segment in np.split(sorted_values, offsets[1:-1]):
        segment.sort()
    is_first = run_starts(sorted_values)
    is_first[offsets[offsets < len(values)]] = True
    return sorted_values[is_first], lengths_to_offsets(is_first)[offsets]
