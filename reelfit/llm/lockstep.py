"""Vectorized alignment of two tokenizations over a batch of texts.

Aligning one text is a two-pointer merge of two sorted lists of token end offsets. The pointers for
all texts in a batch are stored in one state array and advance together, so each merge step takes
a few array operations regardless of the batch size.
"""

from typing import NamedTuple

import numpy as np

from reelfit.llm.batches import lengths_to_offsets

# Split longer texts into independently merged segments (lanes), so that a straggler does not keep
# the loop running on a nearly empty state array.
LANE_TOKENS = 256


class TokenBatch(NamedTuple):
    """Concatenated token ``ids`` of several texts, with byte ``widths`` and per-text ``bounds``."""

    ids: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray


def mask_texts(tokens: TokenBatch, kept: np.ndarray) -> TokenBatch:
    """Drop the tokens of texts where ``kept`` is false, leaving them in the batch as empty."""
    counts = np.diff(tokens.bounds)
    token_mask = np.repeat(kept, counts)
    return TokenBatch(
        tokens.ids[token_mask],
        tokens.widths[token_mask],
        lengths_to_offsets(counts * kept),
    )


def find_aligned_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices in ``a`` and ``b`` of all token pairs with the same end offset.

    Each pair is a link, and the boundary after it ends an alignment group. Both batches must encode
    the same texts, and every token must be at least one byte long.
    """
    a_offsets = lengths_to_offsets(a.widths)
    b_offsets = lengths_to_offsets(b.widths)
    a_ends, b_ends = a_offsets[1:], b_offsets[1:]
    a_to_b = np.full(len(a.ids), -1)
    state = _init_lanes(a_offsets, a.bounds, b_offsets)
    while state.shape[1]:
        a_idx, b_idx, stop = state
        a_end, b_end = a_ends[a_idx], b_ends[b_idx]
        a_to_b[a_idx] = np.where(a_end == b_end, b_idx, -1)
        a_idx += a_end <= b_end
        b_idx += b_end <= a_end
        if not (active := a_idx < stop).all():
            state = state.compress(active, axis=1)
    aligned_idx = np.flatnonzero(a_to_b >= 0)
    return aligned_idx, a_to_b[aligned_idx]


def _init_lanes(
    a_offsets: np.ndarray, a_bounds: np.ndarray, b_offsets: np.ndarray
) -> np.ndarray:
    """Build the initial state: one column per lane, holding both pointers and A's stop index.

    A lane starts at each text, and at every ``LANE_TOKENS``-th token of A that starts on a token
    boundary of B.
    """
    candidates = np.arange(0, a_bounds[-1], LANE_TOKENS)
    is_aligned = (
        b_offsets[np.searchsorted(b_offsets, a_offsets[candidates])]
        == a_offsets[candidates]
    )
    lane_bounds = np.union1d(a_bounds, candidates[is_aligned])
    return np.stack(
        [
            lane_bounds[:-1],
            np.searchsorted(b_offsets, a_offsets[lane_bounds[:-1]]),
            lane_bounds[1:],
        ]
    )
