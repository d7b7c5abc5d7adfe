"""Bit-sliced Bloom filter signatures for computing upper bounds on document scores.

A document's signature is a Bloom filter of its terms. A term is inserted again at a new *level*
each time its frequency doubles, so the filter overestimates frequency as well as membership.
Documents with the same filter size are grouped into a *panel*, which is stored transposed: each
bit slice holds one bit per document. ANDing a key's slices gives a bitmap of the documents that
may contain it (Goodwin et al., "BitFunnel: Revisiting Signatures for Search", 2017).
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelfit.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    ranges,
    to_byte_buffer,
)
from reelfit.llm.words import Words, combine_hashes, hash_multipliers

# Cap the number of documents and terms per matrix, regardless of input size.
TEXTS_PER_BATCH = 1024
_TERMS_PER_BATCH = 2048
_PANEL_BITS = 1 << 21
_N_LEVELS = 33

# Terms consist of digits, letters and non-ASCII bytes. A-Z is lowercased; delimiters map to spaces.
_TERM_CHARACTERS = string.digits + string.ascii_letters
_ASCII_BYTES = [
    ord(char.lower() if char in _TERM_CHARACTERS else " ")
    for char in map(chr, range(128))
]
_TERM_BYTES = np.array([*_ASCII_BYTES, *range(128, 256)], np.uint8)

# Maps (term frequency, document length) to an unweighted term score. Increases with frequency.
TermScorer = Callable[[np.ndarray | int, np.ndarray], np.ndarray]


class Postings:
    """The distinct ``terms`` in a batch of documents and their per-document frequencies.

    ``text``, ``term`` and ``frequency`` have one entry per document-term pair, sorted by document.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        words = Words(from_byte_buffer(_TERM_BYTES[data], offsets))
        encoded = words.encoded()
        self.terms = encoded.dictionary
        self.lengths = words.counts
        occurrences = (
            words.per_word(np.arange(len(texts))) << 32 | encoded.indices.to_numpy()
        )
        pairs, self.frequency = np.unique(occurrences, return_counts=True)
        self.text = pairs >> 32
        self.term = pairs & 0xFFFFFFFF

    def hashes(self) -> np.ndarray:
        terms = self.terms.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


@dataclass(frozen=True)
class BloomConfig:
    """Bloom filter sizing. Smaller filters require more rescoring but do not change the results."""

    bits_per_key: int = 16
    n_hashes: int = 8

    def n_bits(self, n_keys: int) -> int:
        return 1 << max(n_keys * self.bits_per_key - 1, 1).bit_length()

    def places(self, keys: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
        """Yield the bit positions of the keys, one array per hash function."""
        shift = np.uint64(65 - n_bits.bit_length())
        for multiplier in hash_multipliers(self.n_hashes, seed=0):
            yield (keys * multiplier >> shift).view(np.int64)


class PanelBuilder:
    """Buffers documents into one panel per filter size, skipping documents with no terms."""

    def __init__(self, bloom: BloomConfig):
        self._bloom = bloom
        self._open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_ids: list, postings: Postings) -> Iterator[dict]:
        """Add a batch of documents and yield any panels that become full."""
        n_levels = np.frexp(postings.frequency - 1)[1] + 1
        levels = ranges(np.zeros_like(n_levels), n_levels)
        keys = _keys(np.repeat(postings.hashes()[postings.term], n_levels), levels)
        doc_starts = np.searchsorted(postings.text, np.arange(1, len(doc_ids)))
        keys_by_doc = np.split(keys, lengths_to_offsets(n_levels)[doc_starts])
        for doc_id, length, doc_keys in zip(
            doc_ids, postings.lengths.tolist(), keys_by_doc
        ):
            if length:
                n_bits = self._bloom.n_bits(len(doc_keys))
                self._open[n_bits].append((doc_id, length, doc_keys.copy()))
                if len(self._open[n_bits]) >= min(
                    max(_PANEL_BITS // n_bits, 8), TEXTS_PER_BATCH
                ):
                    yield self._close(n_bits)

    def finish(self) -> Iterator[dict]:
        return map(self._close, sorted(self._open))

    def _close(self, n_bits: int) -> dict:
        doc_ids, lengths, keys = zip(*self._open.pop(n_bits))
        slices = np.zeros((n_bits, (len(keys) + 7) // 8), np.uint8)
        for bit in range(min(len(keys), 8)):
            keys_for_bit = keys[bit::8]
            columns = np.repeat(
                np.arange(len(keys_for_bit)), list(map(len, keys_for_bit))
            )
            for positions in self._bloom.places(np.concatenate(keys_for_bit), n_bits):
                slices.ravel()[positions * slices.shape[1] + columns] |= 0x80 >> bit
        return {"doc_ids": doc_ids, "lengths": lengths, "slices": slices.tobytes()}


class QueryBlock:
    """A batch of queries and their term weights. Scores are query-by-document matrices."""

    def __init__(
        self,
        queries: Postings,
        weights: np.ndarray,
        scorer: TermScorer,
        bloom: BloomConfig,
    ):
        self.n_queries = len(queries.lengths)
        self._queries = queries
        self._hashes = queries.hashes()
        self._weights = weights
        self._gain = scorer
        self._bloom = bloom

    def upper_bounds(self, panel: bytes, lengths: np.ndarray) -> np.ndarray:
        """Compute score upper bounds for a panel's documents using only its bit slices.

        Each term is scored with the maximum frequency of the highest level that it matches.
        """
        slices = np.frombuffer(panel, np.uint8).reshape(-1, (len(lengths) + 7) // 8)
        bounds = np.zeros((self.n_queries, len(lengths)), np.int64)
        for terms in _iter_term_batches(np.flatnonzero(self._weights)):
            present = np.full((len(terms), slices.shape[1]), 0xFF, np.uint8)
            prev_score = 0
            for level in range(_N_LEVELS):
                for positions in self._bloom.places(
                    _keys(self._hashes[terms], level), len(slices)
                ):
                    present &= slices[positions]
                has_match = present.any(axis=1)
                if not has_match.any():
                    break
                terms = terms[has_match]
                present = present[has_match]
                bitmaps = np.unpackbits(present, axis=1, count=len(lengths))
                level_score = self._gain(1 << level, lengths)
                bounds += self._weighted_sums(terms, bitmaps) * (
                    level_score - prev_score
                )
                prev_score = level_score
        return bounds

    def exact_scores(self, texts: pa.Array) -> np.ndarray:
        """Compute exact document scores, comparing terms by value rather than by hash."""
        postings = Postings(texts)
        query_term_ids = (
            pc.index_in(postings.terms, self._queries.terms).fill_null(-1).to_numpy()
        )
        in_query = query_term_ids[postings.term] >= 0
        term_idx = query_term_ids[postings.term[in_query]]
        doc_idx = postings.text[in_query]
        tf_scores = self._gain(postings.frequency[in_query], postings.lengths[doc_idx])
        scores = np.zeros((self.n_queries, len(texts)), np.int64)
        for terms in _iter_term_batches(np.unique(term_idx)):
            mask = (term_idx >= terms[0]) & (term_idx <= terms[-1])
            matrix = np.zeros((len(terms), len(texts)))
            matrix[np.searchsorted(terms, term_idx[mask]), doc_idx[mask]] = tf_scores[
                mask
            ]
            scores += self._weighted_sums(terms, matrix)
        return scores

    def _weighted_sums(self, terms: np.ndarray, term_matrix: np.ndarray) -> np.ndarray:
        """Return, for each query, the weighted sum of the ``term_matrix`` rows for its terms.

        All values are integers and per-batch sums stay below 2**53, so float64 is exact.
        """
        term_to_row = np.full(len(self._weights), -1)
        term_to_row[terms] = np.arange(len(terms))
        mask = term_to_row[self._queries.term] >= 0
        query_idx = self._queries.text[mask]
        term_idx = self._queries.term[mask]
        weights = np.zeros((self.n_queries, len(terms)))
        weights[query_idx, term_to_row[term_idx]] = self._weights[term_idx]
        return (weights @ term_matrix.astype(float, copy=False)).astype(np.int64)


def _keys(term_hashes: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return combine_hashes([term_hashes, np.asarray(levels).astype(np.uint64)])


def _iter_term_batches(terms: np.ndarray) -> Iterator[np.ndarray]:
    return (
        terms[i : i + _TERMS_PER_BATCH] for i in range(0, len(terms), _TERMS_PER_BATCH)
    )
