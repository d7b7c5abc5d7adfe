"""Best-two-fit bin packing on a histogram of lengths.

Each bin is filled greedily with the longest item that still fits. Its shortest item is then
replaced by two unpacked items if they fill the available space more tightly (Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm", 1991).

Items of equal length are interchangeable, so consecutive bins are identical while enough items
remain. Bins are therefore emitted as patterns with repeat counts. Runtime depends on the capacity
rather than the number of items, and the result matches packing the items individually.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The item lengths in a bin and the number of bins that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def best_two_fit(counts: np.ndarray) -> Iterator[PackingPattern]:
    """Pack ``counts[n]`` items of each length ``n >= 1``. Bin capacity is ``len(counts) - 1``."""
    remaining = counts.astype(np.int64)
    while greedy_lengths := _fill_greedily(remaining):
        lengths = _swap_in_best_pair(greedy_lengths, remaining)
        # The swapped-out item must still be available for the greedy fill of the last repeat.
        used, required = Counter(lengths), Counter(lengths) | Counter(greedy_lengths)
        repeats = 1 + min(
            (remaining[length] - required[length]) // n for length, n in used.items()
        )
        np.subtract.at(remaining, lengths, repeats)
        yield PackingPattern(tuple(lengths), int(repeats))


def _fill_greedily(counts: np.ndarray) -> list[int]:
    available = np.flatnonzero(counts[1:]) + 1
    lengths = []
    free_space = len(counts) - 1
    while n_fitting := np.searchsorted(available, free_space, side="right"):
        longest = int(available[n_fitting - 1])
        available = available[: n_fitting - 1]
        n_packed = min(int(counts[longest]), free_space // longest)
        lengths += [longest] * n_packed
        free_space -= longest * n_packed
    return lengths


def _swap_in_best_pair(lengths: list[int], counts: np.ndarray) -> list[int]:
    """Replace the shortest item with the best-fitting pair, preferring the most balanced on ties.

    Single-item bins are left unchanged, since the item would need its own bin later. Both
    replacements are shorter than the removed item (otherwise the greedy fill would have chosen
    them), so the bin has not used any items of their lengths.
    """
    *retained, shortest = lengths
    free_space = len(counts) - 1 - sum(retained)
    candidates = np.flatnonzero(counts[1:shortest]) + 1
    candidate_idx = np.arange(len(candidates))
    # Pair each candidate with the longest item of equal or shorter length that still fits.
    max_fit_idx = np.searchsorted(candidates, free_space - candidates, side="right") - 1
    partner_idx = np.minimum(max_fit_idx, candidate_idx - (counts[candidates] < 2))
    pair_lengths = np.where(partner_idx >= 0, candidates + candidates[partner_idx], 0)
    if not retained or pair_lengths.max(initial=0) <= shortest:
        return lengths
    best_idx = pair_lengths.argmax()
    return [
        *retained,
        int(candidates[best_idx]),
        int(candidates[partner_idx[best_idx]]),
    ]
