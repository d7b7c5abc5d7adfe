"""Batch BPE encoding over independent text fragments, and the matching decoder.

No merge can span two bytes that are not adjacent in any token. Such a forced boundary is a safe
split point: the fragments on either side are encoded independently and their ids concatenated.
Splitting happens at two levels. Boundaries before whitespace produce short, recurring chunks, and
each distinct chunk is encoded once. The remaining boundaries split a chunk's normalised words into
the fragments that merges are applied to.
"""

import heapq
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelfit.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    lists,
    to_byte_buffer,
)
from reelfit.llm.vocabulary import Vocabulary
from reelfit.llm.word_splitting import SplitChunks, WordSplitter
from reelfit.llm.words import is_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 10 << 20
_SHORT_LENGTH_THRESHOLD = 48
_REMOVED = -1


class Encoder:
    """Encodes texts as token ids, with a size-bounded cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged_ids = vocabulary.merges.T
        self._ranks = pd.Index(left << 32 | right)
        self._rank_of = {pair: rank for rank, pair in enumerate(self._ranks.tolist())}
        self._splitter = WordSplitter(
            vocabulary.normalizer, vocabulary.pre_tokenizer, vocabulary.plain_tables
        )
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffer(texts)
        split_points = self._chunk_cuts(data, text_offsets)
        packed_ids, chunk_offsets = to_byte_buffer(
            self._packed_ids(from_byte_buffer(data, split_points))
        )
        offsets = (
            chunk_offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return packed_ids.view(TOKEN_ID_DTYPE), offsets

    def _chunk_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find splits between texts, around added tokens and at forced boundaries before whitespace."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_whitespace(data))
        is_boundary[spaces] = ~self._vocabulary.joinable[data[spaces - 1], data[spaces]]
        for start, end in pairwise(text_offsets.tolist()):
            for token in self._added_pattern.finditer(data.data, start, end):
                is_boundary[token.start() : token.end()] = False
                is_boundary[list(token.span())] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        """Reset the chunk cache to contain only the added tokens."""
        added_tokens = self._vocabulary.added_tokens
        self._known = pa.array(list(added_tokens), pa.large_binary())
        ids = np.array(list(added_tokens.values()), TOKEN_ID_DTYPE)
        self._known_ids = from_byte_buffer(
            ids, np.arange(len(ids) + 1) * TOKEN_ID_DTYPE.itemsize
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes. Chunks are indexed in order of first occurrence."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        self._known = dict_encoded.dictionary
        new_ids = self._encode_chunks(self._known[n_cached:])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = self._splitter.are_plain(chunks)
        encoded = [
            self._encode_words(self._splitter.split_plain(chunks.filter(is_plain))),
            self._encode_words(self._splitter.split_any(chunks.filter(~is_plain))),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_words(self, chunks: SplitChunks) -> pa.Array:
        vocabulary = self._vocabulary
        data = chunks.data
        word_ends = chunks.word_bounds[1:] - 1
        symbols = vocabulary.byte_ids[data]
        symbols[word_ends] = vocabulary.last_byte_ids[data[word_ends]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
        is_boundary[chunks.word_bounds] = True

        merged = self._merge_fragments(symbols, np.flatnonzero(is_boundary))
        is_token = merged != _REMOVED
        offsets = (
            lengths_to_offsets(is_token)[chunks.chunk_bounds] * TOKEN_ID_DTYPE.itemsize
        )
        return from_byte_buffer(merged[is_token].astype(TOKEN_ID_DTYPE), offsets)

    def _merge_fragments(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every fragment, marking vacated positions as ``_REMOVED``.

        Short fragments of equal length are batched into a matrix. Each step merges the best-ranked
        pair in every row, which moves the row to the next shorter matrix.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(symbols), _REMOVED)
        merged[starts] = symbols[starts]
        for start, end in zip(
            starts[lengths > _SHORT_LENGTH_THRESHOLD],
            offsets[1:][lengths > _SHORT_LENGTH_THRESHOLD],
        ):
            merged[start:end] = self._merge_long(symbols[start:end].tolist())

        max_length = min(_SHORT_LENGTH_THRESHOLD, lengths.max(initial=1))
        positions = np.empty(0, int)
        rows = np.empty((0, max_length), int)
        for length in range(max_length, 1, -1):
            columns = np.arange(length)
            new_starts = starts[lengths == length]
            positions = np.concatenate([positions, new_starts])
            rows = np.concatenate([rows, symbols[new_starts[:, None] + columns]])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks = self._ranks.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs with no merge have rank -1, which sorts last when viewed as unsigned.
            best_idx = ranks.view(np.uintp).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best_idx]
            done = rank < 0
            merged[positions[done, None] + columns] = rows[done]
            positions = positions[~done]
            rows = rows[~done]
            best_idx = best_idx[~done]
            rank = rank[~done]
            rows[np.arange(len(rows)), best_idx] = self._merged_ids[rank]
            rows = rows[columns != best_idx[:, None] + 1].reshape(-1, length - 1)
        merged[positions] = rows[:, 0]
        return merged

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one fragment of any length, using a priority queue of pairs."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        queue = []

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def enqueue(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(queue, rank << 32 | pos)

        for pos in range(end):
            enqueue(pos)
        while queue:
            rank, pos = divmod(heapq.heappop(queue), 1 << 32)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._merged_ids[rank]),
                    _REMOVED,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue(prev_pos[pos])
                enqueue(pos)
        return symbols


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self._separator = pa.scalar(vocabulary.separator)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self._spellings))
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        joined = pc.binary_join(
            lists(self._spellings.take(ids), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
