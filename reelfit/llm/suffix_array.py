"""Suffix array construction and repeat detection for integer sequences."""

import numpy as np

from reelfit.llm.batches import run_starts


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    "Faster Suffix Sorting", 2007). In natural language, most ties resolve within two words.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.full(n + 1, -1, np.int32)
    ranks_by_level = []
    pending, keys = np.arange(n), symbols
    while len(pending):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[pending] = suffix_array[pending][sort_order]
        is_group_start = run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(pending * is_group_start)
        prefix_length = 1 << len(ranks_by_level)
        ranks_by_level.append(rank.copy())
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (n + 1) + rank[suffixes + prefix_length]
        )
    return suffix_array, _compute_lcp_lengths(
        suffix_array[:-1], suffix_array[1:], ranks_by_level
    )


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated span not contained in a longer repeated span.

    A suffix's deepest LCP interval gives the longest repeat starting at that position. The repeat
    is maximal unless the one starting a symbol earlier extends just as far. Both the starts and
    the ends of the returned spans are increasing.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    max_lcp = np.zeros(len(symbols), np.int64)
    max_lcp[suffix_array[:-1]] = lcp
    max_lcp[suffix_array[1:]] = np.maximum(max_lcp[suffix_array[1:]], lcp)
    starts = np.flatnonzero(
        (max_lcp > 0) & run_starts(np.arange(len(symbols)) + max_lcp)
    )
    return starts, max_lcp[starts]


def _compute_lcp_lengths(
    left: np.ndarray, right: np.ndarray, ranks_by_level: list
) -> np.ndarray:
    """Compute each pair's LCP length from its highest tied level, adding lower powers of two."""
    pairs, tied_by_level = np.arange(len(left)), []
    for rank in ranks_by_level:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        tied_by_level.append(pairs)
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks_by_level))):
        rank = ranks_by_level[level]
        pairs = tied_by_level[level]
        is_equal = rank[left[pairs] + lcp[pairs]] == rank[right[pairs] + lcp[pairs]]
        lcp[pairs[is_equal]] += 1 << level
    return lcp
