"""Multi-pattern glob matching with a bit-parallel automaton.

Each pattern is a chain of states, and each state is one bit in an array of 64-bit words. Consuming
a byte shifts all bits forward by one state and masks them with the states that the byte may enter
(Shift-And; Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002). A wildcard is a
state with a self-loop. Matching is linear in the text length, with no backtracking.

A pattern must match the entire text. ``**`` matches any bytes, ``*`` any bytes except ``/``, ``?``
one byte, and ``[a-z]`` or ``[!a-z]`` one byte of a class. A backslash escapes the next byte.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from reelfit.llm.batches import to_byte_buffer

_GLOB_TOKEN = re.compile(rb"\*\*+|\[!?[^\]]+\]|\\.|.", re.DOTALL)
_CLASS_MEMBER = re.compile(rb"(.)(?:-(.))?", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 18
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``literal``."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """A set of glob patterns compiled into transition bitmasks, using 64 bytes per state."""

    def __init__(self, patterns: Sequence[str]):
        tokenized_patterns = [
            _GLOB_TOKEN.findall(pattern.encode()) for pattern in patterns
        ]
        n_words = sum(len(tokens) + 1 for tokens in tokenized_patterns) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, n_words), np.uint64)
        self._pattern_of = np.full(64 * n_words + 1, -1)

        state = 0
        for pattern_idx, tokens in enumerate(tokenized_patterns):
            self._initial[state // 64] |= _state_bit(state)
            for token in tokens:
                is_star = token.startswith(b"*")
                state += not is_star
                masks = self._stay if is_star else self._enter
                masks[_accepted_byte_mask(token), state // 64] |= _state_bit(state)
            self._accepting[state // 64] |= _state_bit(state)
            self._pattern_of[state] = pattern_idx
            state += 1

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = to_byte_buffer(texts)
        starts, lengths = offsets[:-1], np.diff(offsets)
        length_order = np.argsort(lengths)
        n_batches = 1 + len(texts) * len(self._initial) // _STATE_WORDS_PER_BATCH
        matches = np.empty(len(texts), np.int32)
        for batch in np.array_split(length_order, n_batches):
            accepted = self._run(data, starts[batch], lengths[batch]) & self._accepting
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_idx]
            lowest_bit = np.bitwise_count(~bits & (bits - _ONE))
            matches[batch] = np.where(
                bits != 0, self._pattern_of[64 * word_idx + lowest_bit], -1
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan all texts in lockstep and return their final states. Texts must be sorted by length."""
        states = np.tile(self._initial, (len(starts), 1))
        finished_counts = np.searchsorted(
            lengths, np.arange(lengths.max(initial=0)), side="right"
        )
        for position, n_finished in enumerate(finished_counts):
            active_states = states[n_finished:]
            byte = data[starts[n_finished:] + position]
            shifted = active_states << _ONE
            shifted[:, 1:] |= active_states[:, :-1] >> _TOP_BIT
            active_states[:] = (shifted & self._enter[byte]) | (
                active_states & self._stay[byte]
            )
        return states


def _state_bit(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)


def _accepted_byte_mask(token: bytes) -> np.ndarray:
    """Return a boolean mask of which of the 256 byte values a glob token accepts."""
    byte_values = np.arange(256)
    if token == b"?" or token.startswith(b"**"):
        return byte_values >= 0
    if token == b"*":
        return byte_values != ord("/")
    if len(token) <= 2:
        return byte_values == token[-1]
    negated = token.startswith(b"[!")
    in_class = np.zeros(256, bool)
    for low, high in _CLASS_MEMBER.findall(token[1 + negated : -1]):
        in_class[low[0] : (high or low)[0] + 1] = True
    return in_class != negated
