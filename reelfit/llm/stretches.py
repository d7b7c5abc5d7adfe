"""Vectorised search for similar spans across many pairs of token sequences.

A span starts and ends on a shared token. Its score is the Jaccard similarity with the equal-length
source window that shares the most tokens with it. In most cases no token repeats and the shared
tokens appear in the same order on both sides, so the score follows from their positions alone.
These *simple* chains of shared tokens are processed here in bulk. The rest are left to the caller.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from reelfit.llm.batches import lengths_to_offsets, ranges, run_starts

# Bounds are relaxed by this tolerance so that rounding errors never prune a valid span.
ROUNDING_TOLERANCE = 1e-3
# Maximum alignment drift, in tokens, between the two sides of a simple chain.
_MOST_DRIFT = 96


class TokenSequences:
    """Concatenated token sequences, delimited by the offsets in ``bounds``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.tokens, self.bounds = tokens, offsets
        seq_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
        )
        self._codes, self._keys = pd.factorize(tokens + seq_ids)
        self._n_repeated = lengths_to_offsets(np.bincount(self._codes)[self._codes] > 1)

    def find(self, seq_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return a position where each token occurs in its sequence, or -1 if not found."""
        keys, positions = self._index
        return positions[keys.get_indexer(tokens + seq_ids.astype(np.uint64))]

    def has_repeats(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return whether each range contains a token that is duplicated within its sequence."""
        return self._n_repeated[end] > self._n_repeated[start]

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        positions = np.full(len(self._keys) + 1, -1)
        positions[self._codes] = np.arange(len(self._codes))
        return pd.Index(self._keys), positions


class Ranges(NamedTuple):
    """Half-open token ranges ``[first, end)``, each paired with a ``source`` sequence."""

    first: np.ndarray
    end: np.ndarray
    source: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Ranges":
        return Ranges(*(column[indexer] for column in self))


class SharedTokenChains:
    """Chains of tokens shared between ranges and their source sequences.

    Chains are split at gaps of at least ``min_tokens / 2``. Only those that could contain a
    matching span with a ``wanted`` token are retained.
    """

    def __init__(
        self,
        own: TokenSequences,
        sources: TokenSequences,
        candidates: Ranges,
        wanted: np.ndarray,
        min_tokens: int,
        threshold: float,
    ):
        self._min_tokens = min_tokens
        self._least = threshold
        lengths = candidates.end - candidates.first
        positions = ranges(candidates.first, lengths)
        pair_ids = np.repeat(np.arange(len(lengths)), lengths)
        matches = sources.find(candidates.source[pair_ids], own.tokens[positions])
        # Position of each shared token in the concatenated candidate ranges and in its source.
        match_pos = np.flatnonzero(matches >= 0)
        source_pos = matches[match_pos]
        source_ids = candidates.source[pair_ids[match_pos]]
        wanted_pos = np.append(np.flatnonzero(wanted[positions]), len(positions))
        self._here = match_pos
        self._there = source_pos
        self._source = source_ids
        self._places = positions[match_pos]
        self._next_wanted = wanted_pos[np.searchsorted(wanted_pos, match_pos)]
        self._source_sizes = np.diff(sources.bounds)

        is_start = run_starts(pair_ids[match_pos]) | (
            2 * (np.diff(match_pos, prepend=0) - 1) >= min_tokens
        )
        first = np.flatnonzero(is_start)
        last = np.flatnonzero(np.roll(is_start, -1))
        width = match_pos[last] - match_pos[first] + 1
        shift = source_pos - match_pos
        is_eligible = (last - first + 1 >= threshold * min_tokens) & (
            width >= min_tokens
        )
        is_eligible &= self._next_wanted[first] <= match_pos[last]
        is_simple = np.logical_and.reduceat(
            is_start | (np.diff(source_pos, prepend=0) > 0), first
        )
        drift = np.maximum.reduceat(shift, first) - np.minimum.reduceat(shift, first)
        is_simple &= drift <= _MOST_DRIFT
        is_simple &= ~own.has_repeats(self._places[first], self._places[last] + 1)
        is_simple &= ~sources.has_repeats(
            np.maximum(source_pos[first] - width, sources.bounds[source_ids[first]]),
            np.minimum(source_pos[last] + width, sources.bounds[source_ids[first] + 1]),
        )
        self._simple = first[is_eligible & is_simple], last[is_eligible & is_simple]
        self.others = self._as_ranges(
            first[is_eligible & ~is_simple], last[is_eligible & ~is_simple]
        )

    def simple_stretches(self) -> tuple[Ranges, np.ndarray]:
        """Return the longest similar span from each token, unless an earlier span contains it.

        Each start is first tried with its furthest feasible end. A span below the threshold is
        retried at the maximum width for which its shared token count would have been sufficient.
        """
        match_pos, threshold = self._here, self._least
        ends = np.full(len(match_pos), -1)
        similarities = np.zeros(len(match_pos))
        start, end = self._furthest_ends()
        covered_end = np.full(len(start), -1)
        while len(start):
            width = match_pos[end] - match_pos[start] + 1
            active = (width >= self._min_tokens) & (end > covered_end)
            active &= match_pos[end] >= self._next_wanted[start]
            start = start[active]
            end = end[active]
            width = width[active]
            covered_end = covered_end[active]
            n_shared = self._most_within(start, end, width)
            source_size = self._source_sizes[self._source[start]]
            similarity = n_shared / (width + np.minimum(width, source_size) - n_shared)
            passes = similarity >= threshold
            ends[start[passes]], similarities[start[passes]] = (
                end[passes],
                similarity[passes],
            )
            covered_end = np.maximum(
                covered_end, np.maximum.accumulate(np.where(passes, end, -1))
            )
            max_total_width = (
                n_shared * (1 + threshold) / threshold + ROUNDING_TOLERANCE
            )
            max_width = np.maximum(
                max_total_width / 2, max_total_width - source_size
            ).astype(int)
            end = (
                np.searchsorted(
                    match_pos, match_pos[start] + np.minimum(max_width, width - 1)
                )
                - 1
            )
        maximal_starts = np.flatnonzero(
            np.diff(np.maximum.accumulate(ends), prepend=-1)
        )
        return (
            self._as_ranges(maximal_starts, ends[maximal_starts]),
            similarities[maximal_starts],
        )

    def _furthest_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair each token in a simple chain with the furthest end that has enough overlap."""
        (first, last), threshold = self._simple, self._least
        n_shared = last - first + 1
        width = self._here[last] - self._here[first] + 1
        start = ranges(first, n_shared)
        # A source shorter than the span contributes fewer mismatched tokens, so allow more slack.
        slack = (
            1
            - threshold
            + threshold * np.maximum(width - self._source_sizes[self._source[first]], 0)
        )
        chain_offsets = (
            np.repeat(np.arange(len(first)), n_shared) * 3 * width.max(initial=0)
        )
        scores = (
            (1 + threshold) * start - 2 * threshold * self._here[start] - chain_offsets
        )
        min_scores = scores - np.repeat(slack, n_shared) - ROUNDING_TOLERANCE
        return (
            start,
            start[
                -1 - np.searchsorted(np.maximum.accumulate(scores[::-1]), min_scores)
            ],
        )

    def _most_within(
        self, start: np.ndarray, end: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        """Return each span's maximum token overlap with any source window of the same width."""
        source_pos = self._there
        max_overlap = end - start + 1
        pending = np.flatnonzero(source_pos[end] - source_pos[start] >= width)
        max_overlap[pending], left = 0, start[pending]
        while len(pending):
            stop = end[pending] + 1
            right = np.minimum(
                np.searchsorted(source_pos, source_pos[left] + width[pending]), stop
            )
            max_overlap[pending] = np.maximum(max_overlap[pending], right - left)
            can_improve = stop - left - 1 > max_overlap[pending]
            pending = pending[can_improve]
            left = left[can_improve] + 1
        return max_overlap

    def _as_ranges(self, first: np.ndarray, last: np.ndarray) -> Ranges:
        return Ranges(self._places[first], self._places[last] + 1, self._source[first])


def find_furthest_ends(
    scores: np.ndarray, positions: np.ndarray, slack: float | np.ndarray
) -> np.ndarray:
    """Return the furthest exclusive end from each position with a score sum of at least ``-slack``.

    Spans must also end on one of ``positions``.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    suffix_max = np.maximum.accumulate(prefix_sums[positions + 1][::-1])
    n_excluded = np.searchsorted(
        suffix_max, prefix_sums[positions] - slack - ROUNDING_TOLERANCE
    )
    return np.append(0, positions + 1)[len(positions) - n_excluded]


def find_previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    order = np.argsort(tokens, kind="stable")
    previous = np.empty(len(tokens), np.int64)
    previous[order] = np.where(run_starts(tokens[order]), -1, np.roll(order, 1))
    return previous


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
