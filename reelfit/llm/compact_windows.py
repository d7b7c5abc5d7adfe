"""Compact windows: an interval encoding of the MinHash values of all passages in a text.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. All
passages that lie within the subtree and contain the node therefore share one MinHash value and form
one compact window. A text of n tokens has only about 2n/t nodes whose subtree contains a passage of
t tokens (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation", 2023). The tokens here are word shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfit.llm.batches import lengths_to_offsets, ranges, run_starts
from reelfit.llm.stretches import (
    ROUNDING_TOLERANCE,
    SharedTokenChains,
    Ranges,
    TokenSequences,
    distinct,
    find_furthest_ends,
    find_previous_occurrences,
)
from reelfit.llm.words import Words, combine_hashes, hash_multipliers

# Break ties between equal tokens by hashed position to keep trees shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def build_cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Return three rows, ``left``, ``root`` and exclusive ``right``, with one column per subtree.

    The trees of all texts are built together, top-down and level by level, skipping subtrees
    narrower than ``min_width``. Hashes are compared by their upper 32 bits. Nodes are returned in
    text order.
    """
    tie_breakers = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = tie_breakers.astype(np.uint64)
    keys[:-1] |= hashes & ~_LOW_32_BITS_MASK
    levels = [np.empty((0, 3), np.int64)]
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_width]):
        left, right = spans.T
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], spans.ravel())[::2]
        root = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.column_stack([left, root, right]))
        spans = np.column_stack([left, root, root + 1, right]).reshape(-1, 2)
    nodes = np.concatenate(levels)
    return nodes[np.argsort(nodes[:, 1])].T


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and LSH parameters for near-duplicate passage search.

    There are ``n_bands * band_size`` hash functions. Two spans become a candidate pair when all
    their hashes match in at least ``min_bands`` bands. Identical passages match in every band.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    shingle_words: int = 5
    n_bands: int = 3
    band_size: int = 2
    min_bands: int = 1
    seed: int = 0

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    def windows(self, texts: pa.Array) -> pa.Table:
        """Return the byte ranges in which all passages of ``min_words`` share a band signature."""
        words = Words(pc.ascii_lower(texts))
        tokens, offsets = words.shingles(self.shingle_words)
        multipliers = hash_multipliers(self.n_bands * self.band_size, self.seed)
        band_tables = []
        for band, band_multipliers in enumerate(multipliers.reshape(self.n_bands, -1)):
            starts, signatures = self._join_windows(tokens, offsets, band_multipliers)
            row = np.searchsorted(offsets, starts, side="right") - 1
            next_starts = np.append(starts[1:], len(tokens))[: len(starts)]
            last_starts = np.minimum(
                next_starts - 1, offsets[row + 1] - self.min_tokens
            )
            ends = last_starts + self.min_tokens
            byte_starts, byte_ends = self.token_bytes(
                words, row, starts - offsets[row], ends - offsets[row]
            )
            # Encode the band index in the key so it can be recovered as key % n_bands.
            keys = (signatures >> np.uint64(1)).astype(np.int64)
            keys += band - keys % self.n_bands
            columns = [
                row,
                keys,
                byte_starts.astype(np.int32),
                byte_ends.astype(np.int32),
            ]
            band_tables.append(pa.table(columns, ["row", "signature", "start", "end"]))
        return pa.concat_tables(band_tables)

    def verify(self, excerpts: pa.StructArray) -> dict:
        """Return as ``found`` the byte ranges of each pair's first excerpt that match its second."""
        words, source_words = (
            Words(pc.ascii_lower(side)) for side in excerpts.flatten()
        )
        query, sources = (
            TokenSequences(*side.shingles(self.shingle_words))
            for side in (words, source_words)
        )
        pairs = Ranges(query.bounds[:-1], query.bounds[1:], np.arange(len(excerpts)))
        matches, similarity = self.stretches(
            query, sources, pairs, np.ones(len(query.tokens), bool)
        )
        offset = query.bounds[matches.source]
        start, end = self.token_bytes(
            words, matches.source, matches.first - offset, matches.end - offset
        )
        spans_by_pair = [[] for _ in range(len(excerpts))]
        for pair, *span in zip(
            *(array.tolist() for array in (matches.source, start, end, similarity))
        ):
            spans_by_pair[pair].append(tuple(span))
        return {"found": spans_by_pair}

    def stretches(
        self,
        own: TokenSequences,
        sources: TokenSequences,
        candidates: Ranges,
        wanted: np.ndarray,
    ) -> tuple[Ranges, np.ndarray]:
        """Return long spans bounded by shared tokens, and their similarity to the source.

        Spans may overlap. Together they cover every span that meets the similarity threshold,
        contains a ``wanted`` token and has no gap of half a passage.
        """
        chains = SharedTokenChains(
            own, sources, candidates, wanted, self.min_tokens, self.min_similarity
        )
        matches, similarities = chains.simple_stretches()
        spans = [np.column_stack(matches)]
        similarities = [similarities]
        for row, source_chains in groupby(zip(*chains.others), key=itemgetter(2)):
            source = SourceTokens(
                sources.tokens[sources.bounds[row] : sources.bounds[row + 1]]
            )
            for chain_start, chain_end, _ in source_chains:
                chain = own.tokens[chain_start:chain_end], wanted[chain_start:chain_end]
                for start, end, similarity in self._stretches_of_any_chain(
                    *chain, source
                ):
                    spans.append((chain_start + start, chain_start + end, row))
                    similarities.append(similarity)
        return Ranges(*np.vstack(spans).T), np.hstack(similarities)

    def token_bytes(self, words: Words, row, start, end) -> tuple:
        """Convert the token range ``[start, end)`` to byte offsets within its text."""
        first_word = words.bounds[row]
        text_offset = words.text_bounds[row]
        last_word = first_word + end + self.shingle_words - 2
        return (
            words.starts[first_word + start] - text_offset,
            words.ends[last_word] - text_offset,
        )

    def _join_windows(
        self, tokens: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the windows of several hashes and return each interval's start and signature.

        The windows of one hash function partition a text's passage starts into intervals.
        """
        windows = []
        for multiplier in multipliers:
            left, root, _ = build_cartesian_tree_nodes(
                tokens * multiplier, offsets, self.min_tokens
            )
            windows.append((np.maximum(left, root - self.min_tokens + 1), tokens[root]))
        all_starts = np.sort(np.concatenate([starts for starts, _ in windows]))
        signatures = combine_hashes(
            minima[np.searchsorted(starts, all_starts, side="right") - 1]
            for starts, minima in windows
        )
        is_run_start = run_starts(signatures) | run_starts(
            np.searchsorted(offsets, all_starts, side="right")
        )
        return all_starts[is_run_start], signatures[is_run_start]

    def _stretches_of_any_chain(
        self, own: np.ndarray, wanted: np.ndarray, source: "SourceTokens"
    ) -> list[tuple]:
        """Find matching spans in the general case, where tokens repeat or are out of order."""
        similarity = source.similarity(own, self.min_similarity)
        if similarity is not None:
            return [(0, len(own), similarity)]
        # A span with very few distinct shingles can miss the threshold despite exact passage matches.
        exact_starts = np.flatnonzero(source.has_parts_of(own, self.min_tokens))
        is_run_start = run_starts(exact_starts - np.arange(len(exact_starts)))
        runs = zip(
            exact_starts[is_run_start],
            exact_starts[np.roll(is_run_start, -1)] + self.min_tokens,
        )
        matches = [(start, end, 1.0) for start, end in runs]
        wanted = wanted.copy()
        for start, end, _ in matches:
            wanted[start:end] = False
        if wanted.any():
            matches += _ChainSearch(
                own, source, self.min_tokens, self.min_similarity
            ).parts(wanted)
        return matches


class _ChainSearch:
    """Searches one chain for matching spans, pruning only those that cannot meet the threshold.

    To reach similarity t, the number of distinct shared tokens must be at least t times the sum of
    the distinct unshared tokens and the distinct tokens in the source window.
    """

    def __init__(
        self, own: np.ndarray, source: "SourceTokens", min_tokens: int, threshold: float
    ):
        self._own = own
        self._source = source
        self._min_tokens = min_tokens
        self._least = threshold
        self._held = source.holds(own)
        self._previous = find_previous_occurrences(own)
        self._sizes, self._foreign = (
            by_width.take(np.arange(len(own) + 1), mode="clip")
            for by_width in (source.fewest_distinct, source.fewest_foreign(own))
        )

    def parts(self, wanted: np.ndarray) -> Iterator[tuple]:
        """Yield the longest matching span from each shared token, if it ends past earlier matches."""
        query = self._own
        source = self._source
        threshold = self._least
        is_shared = self._held
        shared = np.flatnonzero(is_shared)
        shared_cumsum = lengths_to_offsets(is_shared)
        wanted_positions = np.append(np.flatnonzero(wanted), len(query))
        next_wanted = wanted_positions[np.searchsorted(wanted_positions, shared)]
        min_ends = np.maximum(shared + self._min_tokens, next_wanted + 1)
        max_ends = self._limits(shared)
        last_match_end = 0
        min_starts = np.zeros(len(query) + 1)
        failed_keys = np.empty(0, np.uint64)
        # Starting just after a shared token that does not recur can only lower the bound.
        can_reuse_limit = np.append(False, is_shared)
        limit = 0
        skip_until = 0
        stride = 0
        can_reuse_limit[self._previous + 1] = False
        for start, min_end, max_end in np.column_stack(
            [shared, min_ends, max_ends]
        ).tolist():
            limit = min(limit, max_end) if can_reuse_limit[start] else max_end
            min_end = max(min_end, last_match_end + 1)
            if limit < min_end or start < skip_until:
                continue
            # After a start with no candidate ends, prune the next starts in blocks of doubling size.
            if stride > 1 and not len(
                self._possible_ends(start, stride, min_end, len(query))[0]
            ):
                skip_until, stride = start + stride, 2 * stride
                continue
            ends, limit = self._possible_ends(start, 1, min_end, limit)
            ends = ends[
                shared_cumsum[ends] - shared_cumsum[start]
                >= threshold * self._min_tokens
            ]
            stride = 0 if len(ends) or stride > 1 else stride + 1
            if not len(ends := ends[min_starts[ends] <= start]):
                continue
            # Periodic text has many spans with the same tokens and width, so reject them together.
            keys = np.cumsum(query[start:limit] * (self._previous[start:limit] < start))
            keys = keys[ends - start - 1] + np.minimum(
                ends - start, len(source)
            ).astype(np.uint64)
            is_pending = ~_contains(failed_keys, keys)
            while is_pending.any():
                end = int(ends[is_pending][-1])
                key = keys[is_pending][-1]
                shortfall = source.shortfall(span := query[start:end], threshold)
                if shortfall < ROUNDING_TOLERANCE and (
                    similarity := source.similarity(span, threshold)
                ):
                    yield start, end, similarity
                    last_match_end = end
                    break
                failed_keys = np.insert(
                    failed_keys, np.searchsorted(failed_keys, key), key
                )
                # Moving either endpoint by one token reduces the shortfall by at most 2.
                start_bounds = (
                    start + shortfall / 2 - ROUNDING_TOLERANCE - np.abs(ends - end)
                )
                min_starts[ends] = np.maximum(min_starts[ends], start_bounds)
                is_pending &= (keys != key) & (min_starts[ends] <= start)

    def _limits(self, shared: np.ndarray) -> np.ndarray:
        """Return an upper bound on the end of a matching span starting at each shared token."""
        threshold = self._least
        is_shared = self._held
        min_distinct = self._sizes
        is_first = self._previous < 0
        is_new_unshared = ~is_shared & is_first
        n_shared = np.sum(is_shared & is_first)
        n_repeats = np.max(np.arange(len(min_distinct)) - min_distinct)
        min_unshared = (
            SourceTokens(self._own).fewest_foreign(self._own[is_shared])
            if n_repeats
            else 0
        )
        min_union = min_unshared + np.maximum(n_shared + self._foreign, min_distinct)
        return np.minimum.reduce(
            [
                find_furthest_ends(
                    is_shared - threshold * (1 + is_new_unshared),
                    shared,
                    threshold * n_repeats,
                ),
                find_furthest_ends(
                    -threshold * is_new_unshared, shared, (1 - threshold) * n_shared
                ),
                shared + np.flatnonzero(n_shared / min_union >= threshold)[-1],
            ]
        )

    def _possible_ends(
        self, start: int, n_starts: int, min_end: int, limit: int
    ) -> tuple:
        """Return the ends in ``[min_end, limit]`` that could match from any of ``n_starts`` starts.

        Also returns the furthest end that could match if source-only tokens were ignored. Only that
        bound remains valid for the next start, whose narrower window may exclude some of them.
        """
        last_start = start + n_starts - 1
        is_shared = self._held
        previous = self._previous
        ends = np.arange(min_end, limit + 1)
        n_shared = np.cumsum(is_shared[start:limit] & (previous[start:limit] < start))[
            ends - start - 1
        ]
        n_unshared = lengths_to_offsets(
            ~is_shared[last_start:limit] & (previous[last_start:limit] < last_start)
        )
        width = np.maximum(ends - last_start, self._min_tokens)
        max_distinct = (
            n_shared / self._least
            - n_unshared[np.maximum(ends - last_start, 0)]
            + ROUNDING_TOLERANCE
        )
        is_feasible = is_shared[ends - 1] & (
            np.maximum(n_shared, self._sizes[width]) <= max_distinct
        )
        max_end = ends[is_feasible].max(initial=0)
        return (
            ends[is_feasible & (n_shared + self._foreign[width] <= max_distinct)],
            max_end,
        )


class SourceTokens:
    """The tokens of an earlier excerpt, indexed to avoid a full scan per comparison.

    A long near-duplicate is split into thousands of spans, and each is compared with the source.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        self._places = np.argsort(tokens)
        self._ordered = tokens[self._places]
        self._best_starts: dict[tuple[int, int], int] = {}
        self._part_sums: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self._tokens)

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        return _contains(self._ordered, tokens)

    def has_parts_of(self, tokens: np.ndarray, width: int) -> np.ndarray:
        """Return, for each window of ``width``, whether a source window has the same tokens."""
        if width not in self._part_sums:
            self._part_sums[width] = np.sort(_moving_sums(self._tokens, width))
        return _contains(self._part_sums[width], _moving_sums(tokens, width))

    def similarity(self, span: np.ndarray, threshold: float) -> float | None:
        """Return the Jaccard similarity of ``span`` to the source, or None if below ``threshold``.

        Compares against the first source window of equal length that shares the most tokens.
        """
        span_tokens, width = distinct(span), len(span)
        shared_tokens = span_tokens[self.holds(span_tokens)]
        if len(shared_tokens) / len(span_tokens) < threshold:
            return None
        # Cache the searches: in periodic text they are expensive, and the same few keep recurring.
        cache_key = (int(shared_tokens.sum()), width)
        if cache_key not in self._best_starts:
            self._best_starts[cache_key] = self._best_start(shared_tokens, width)
        start = self._best_starts[cache_key]
        window_tokens = distinct(self._tokens[start : start + width])
        n_shared = np.count_nonzero(_contains(span_tokens, window_tokens))
        similarity = n_shared / (len(span_tokens) + len(window_tokens) - n_shared)
        return similarity if similarity >= threshold else None

    @cached_property
    def fewest_distinct(self) -> np.ndarray:
        """Lower bound on the distinct token count of any window, indexed by window width."""
        repeats = np.flatnonzero(self._previous >= 0)
        widths = np.arange(len(self) + 1)
        min_counts = widths - np.searchsorted(
            np.sort(repeats - self._previous[repeats]), widths
        )
        for width in 1 << np.arange(len(self).bit_length()):
            if min_counts[width] < width:
                min_counts[width] = self._distinct_totals(
                    np.ones(len(self)), width
                ).min()
        return np.maximum.accumulate(min_counts)

    def fewest_foreign(self, tokens: np.ndarray) -> np.ndarray:
        """Like :attr:`fewest_distinct`, but count only source tokens absent from ``tokens``."""
        source_only = 1.0 - _contains(distinct(tokens), self._tokens)
        min_counts = np.zeros(len(self) + 1)
        for width in 1 << np.arange(len(self).bit_length()):
            min_counts[width] = self._distinct_totals(source_only, width).min()
        return np.maximum.accumulate(min_counts)

    def shortfall(self, span: np.ndarray, threshold: float) -> float:
        """Return how many more shared tokens the best equal-length window needs for ``threshold``."""
        span_tokens = distinct(span)
        weights = np.full(len(self), -threshold)
        weights[self._places[_contains(span_tokens, self._ordered)]] = 1
        return (
            threshold * len(span_tokens)
            - self._distinct_totals(weights, len(span)).max()
        )

    def _distinct_totals(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Sum the weights of the distinct tokens in each sliding window of ``width``."""
        first_windows = np.maximum(self._previous, np.arange(len(self)) - width) + 1
        totals = (
            np.cumsum(np.bincount(first_windows, weights, len(self)) - weights)
            + weights
        )
        return totals[: max(len(self) - width, 0) + 1]

    @cached_property
    def _previous(self) -> np.ndarray:
        return find_previous_occurrences(self._tokens)

    def _best_start(self, wanted: np.ndarray, width: int) -> int:
        """Return the start of the first window with the most ``wanted`` tokens.

        That window must either start at position 0 or end on a wanted token.
        """
        left, right = (
            np.searchsorted(self._ordered, wanted, side) for side in ("left", "right")
        )
        positions = np.sort(self._places[ranges(left, right - left)])
        starts = np.maximum(positions - width + 1, 0)
        counts = np.searchsorted(positions, starts + width) - np.searchsorted(
            positions, starts
        )
        return starts[counts.argmax()]


def _moving_sums(tokens: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(tokens.view(np.int64))
    return prefix_sums[width:] - prefix_sums[:-width]


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
