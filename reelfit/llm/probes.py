"""Find spans that may still duplicate earlier regions and compare them with candidate sources.

A *probe* is a span of a region that earlier regions could match beyond what is already marked for
removal, plus a set of tokens of which any such match must contain at least one. The rarest
sufficient tokens are used, so a frequent passage's tokens are probed only until it is removed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelfit.llm.batches import (
    lengths_to_offsets,
    lists,
    ranges,
    run_starts,
    segment_sum,
)
from reelfit.llm.compact_windows import PassageSearchConfig
from reelfit.llm.stretches import (
    Ranges,
    TokenSequences,
    distinct,
    find_furthest_ends,
    find_previous_occurrences,
)
from reelfit.llm.words import Words, segment_unique

# ``first`` and ``end`` are token offsets. A probe is resolved once the tokens at positions
# ``needs`` are removed. It only applies to sources whose repeat-free width is below ``width``.
PROBES_SCHEMA = (
    "array<struct<tokens array<long>, needs array<int>, first int, end int, width int>>"
)

_UNBOUNDED_WIDTH = (1 << 31) - 1
_ITEMS_PER_BATCH = 1 << 19
_GROWTH_FACTOR = 4


def index_entries(excerpts: pa.Array, search: PassageSearchConfig) -> dict:
    """Return each excerpt's sorted distinct ``tokens`` and its repeat-free width, ``plain``."""
    tokens, bounds = Words(pc.ascii_lower(excerpts)).shingles(search.shingle_words)
    unique_tokens, unique_bounds = segment_unique(tokens, bounds)
    # No window up to this width contains a repeated token.
    repeat_free_widths = np.diff(bounds)
    for row in np.flatnonzero(np.diff(unique_bounds) < repeat_free_widths):
        previous = find_previous_occurrences(tokens[bounds[row] : bounds[row + 1]])
        repeat_free_widths[row] = np.min(
            np.flatnonzero(previous >= 0) - previous[previous >= 0]
        )
    return {
        "tokens": lists(unique_tokens.view(np.int64), unique_bounds),
        "plain": repeat_free_widths,
    }


def find_probes(
    regions: pa.StructArray, search: PassageSearchConfig, n_asked: int
) -> dict:
    """Return each region's ``probes``, their tokens' ``lanes`` and a per-token ``uncut`` byte mask.

    Each region lists its removed byte ranges (``cut``) and the tokens seen in earlier regions
    (``known``), with their ``rank`` in :func:`index_entries`, region count ``n`` and ``lane``.
    Tokens in at most ``n_asked`` regions were already checked against all of them and are skipped.
    """
    words = Words(pc.ascii_lower(regions.field("excerpt")))
    tokens, bounds = words.shingles(search.shingle_words)
    retained_mask = np.ones(len(tokens), bool)
    probes = [[] for _ in range(len(regions))]
    lanes = [[] for _ in range(len(regions))]
    for row, (known_tokens, removed_ranges) in enumerate(
        zip(regions.field("known"), regions.field("cut"))
    ):
        row_tokens, is_retained = (
            array[bounds[row] : bounds[row + 1]] for array in (tokens, retained_mask)
        )
        starts, ends = search.token_bytes(
            words, row, np.arange(len(row_tokens)), np.arange(len(row_tokens)) + 1
        )
        for start, end in zip(
            *(field.to_numpy() for field in removed_ranges.values.flatten())
        ):
            is_retained[
                np.searchsorted(starts, start) : np.searchsorted(ends, end, "right")
            ] = False
        ranks, *token_stats = (
            field.to_numpy() for field in known_tokens.values.flatten()
        )
        stats_by_rank = np.zeros((2, len(row_tokens)), np.int64)
        stats_by_rank[:, ranks] = token_stats
        frequencies, token_lanes = stats_by_rank[
            :, np.searchsorted(distinct(row_tokens), row_tokens)
        ]
        for segment, width, rarest, removable in _find_rarest_tokens(
            row_tokens, frequencies, is_retained, search
        ):
            if len(rarest := rarest[frequencies[rarest] > n_asked]):
                probe_tokens = distinct(row_tokens[rarest]).view(np.int64)
                probes[row].append(
                    (probe_tokens, removable, segment.start, segment.stop, width)
                )
                lanes[row] = sorted({*lanes[row], *token_lanes[rarest].tolist()})
    mask_bytes = [
        row_mask.tobytes() for row_mask in np.split(retained_mask, bounds[1:-1])
    ]
    return {"probes": probes, "lanes": lanes, "uncut": mask_bytes}


def compare_in_tile(tile: pa.Table, search: PassageSearchConfig) -> pa.Table:
    """Match a tile's probing regions against its other regions, the candidate sources.

    Sources are compared earliest first in growing batches, and resolved probes are dropped between
    batches. A match is reported only if it removes a token that no earlier source's match removes.
    """
    tile = tile.sort_by("region")
    has_probes = pc.is_valid(tile["probes"])
    probes = _TileProbes(tile.filter(has_probes), search)
    sources = tile.filter(pc.invert(has_probes))
    source_sequences = TokenSequences(*_words(sources).shingles(search.shingle_words))
    matches = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    for candidates in probes.comparisons(sources, source_sequences):
        spans, similarity = search.stretches(
            probes.own, source_sequences, candidates, probes.uncut
        )
        removes_tokens = probes.cut(spans)
        matches.append((*spans.take(removes_tokens), similarity[removes_tokens]))
    starts, ends, source_idx, similarity = map(np.concatenate, zip(*matches))
    source_columns = {
        "source_id": sources["doc_id"],
        "source_version": sources["version"],
    }
    matched_sources = {
        name: column.take(source_idx) for name, column in source_columns.items()
    }
    return pa.table(
        probes.located(starts, ends) | matched_sources | {"similarity": similarity}
    )


class _TileProbes:
    """The probing regions of a tile, with all their probes stored in flat arrays."""

    def __init__(self, regions: pa.Table, search: PassageSearchConfig):
        self._regions = regions
        self._search = search
        self._words = _words(regions)
        self.own = TokenSequences(*self._words.shingles(search.shingle_words))
        self.uncut = np.frombuffer(bytearray().join(regions["uncut"].to_pylist()), bool)
        probes = regions["probes"].combine_chunks()
        self._row = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
        self._tokens, removable, starts, ends, widths = probes.flatten().flatten()
        offsets = self.own.bounds[self._row]
        n_removable = removable.value_lengths().to_numpy()
        self._first = offsets + starts.to_numpy()
        self._end = offsets + ends.to_numpy()
        self._needs = np.repeat(offsets, n_removable) + removable.flatten().to_numpy()
        self._need_bounds = lengths_to_offsets(n_removable)
        self._width = widths.to_numpy()

    def comparisons(
        self, sources: pa.Table, source_sequences: TokenSequences
    ) -> Iterator[Ranges]:
        """Pair unresolved probe ranges with earlier sources of their tokens, in bounded batches."""
        n_sources = len(sources)
        token_to_probe = np.repeat(
            np.arange(len(self._row)), self._tokens.value_lengths().to_numpy()
        )
        codes, probe_tokens = pd.factorize(
            self._tokens.flatten().to_numpy().view(np.uint64)
        )
        source_codes = pd.Index(probe_tokens).get_indexer(source_sequences.tokens)
        token_to_source = np.repeat(
            np.arange(n_sources), np.diff(source_sequences.bounds)
        )
        postings = distinct(
            (source_codes * n_sources + token_to_source)[source_codes >= 0]
        )
        n_earlier = np.searchsorted(sources["region"], self._regions["region"])[
            self._row
        ]
        probe_docs = self._regions["document"].to_numpy()[self._row]
        source_docs = sources["document"].to_numpy()
        repeat_free_widths = sources["plain"].to_numpy()

        low, high = 0, 1
        while low < n_sources:
            is_unresolved = segment_sum(self.uncut[self._needs], self._need_bounds) > 0
            is_active = (is_unresolved & (n_earlier > low))[token_to_probe]
            token_to_probe, codes = token_to_probe[is_active], codes[is_active]
            starts, stops = (
                np.searchsorted(postings, codes * n_sources + bound)
                for bound in (low, np.minimum(high, n_earlier[token_to_probe]))
            )
            for batch in _iter_batch_slices(counts := stops - starts):
                source_idx = postings[ranges(starts[batch], counts[batch])] % n_sources
                pairs = distinct(
                    np.repeat(token_to_probe[batch], counts[batch]) * n_sources
                    + source_idx
                )
                probe_idx, source_idx = np.divmod(pairs, n_sources)
                is_eligible = repeat_free_widths[source_idx] < self._width[probe_idx]
                is_eligible &= source_docs[source_idx] != probe_docs[probe_idx]
                merged = self._joined(probe_idx[is_eligible], source_idx[is_eligible])
                yield from map(
                    merged.take, _iter_batch_slices(merged.end - merged.first)
                )
            low, high = high, high * _GROWTH_FACTOR

    def cut(self, spans: Ranges) -> np.ndarray:
        """Mark spans as removed and return a mask of those that were first to remove a token."""
        order = np.argsort(spans.source, kind="stable")
        removes_tokens = np.zeros(len(order), bool)
        for span_idx, start, end in zip(order, spans.first[order], spans.end[order]):
            removes_tokens[span_idx] = self.uncut[start:end].any()
            self.uncut[start:end] = False
        return removes_tokens

    def located(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Map token spans to their documents and byte ranges."""
        row = np.searchsorted(self.own.bounds, starts, side="right") - 1
        token_offsets = self.own.bounds[row]
        byte_offsets = self._regions["start"].to_numpy()[row]
        byte_bounds = self._search.token_bytes(
            self._words, row, starts - token_offsets, ends - token_offsets
        )
        byte_starts, byte_ends = (
            (byte_offsets + bound).astype(np.int32) for bound in byte_bounds
        )
        documents = {
            name: self._regions[name].take(row) for name in ("doc_id", "version")
        }
        return documents | {"start": byte_starts, "end": byte_ends}

    def _joined(self, probe_idx: np.ndarray, source_idx: np.ndarray) -> Ranges:
        """Merge overlapping probe ranges for each source."""
        stride = len(self.uncut) + 1
        starts, ends = (
            source_idx * stride + bound[probe_idx] for bound in (self._first, self._end)
        )
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_range_start = starts >= np.append(0, max_ends)[:-1]
        sources, starts = np.divmod(starts[is_range_start], stride)
        return Ranges(starts, max_ends[np.roll(is_range_start, -1)] % stride, sources)


def _find_rarest_tokens(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    is_retained: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
    """Yield candidate segments with their width, rarest token positions and removable positions.

    Levels grow with the log of region frequency; a level 0 token occurs in no earlier region.
    """
    levels = np.frexp(frequencies)[1]
    for level in distinct(
        levels[(levels > 0) & (levels <= levels[is_retained].max(initial=0))]
    ):
        is_shared = levels >= level
        for repeat_free in (True, False):
            for segment in _find_candidate_segments(
                tokens, is_shared, repeat_free, search
            ):
                if len(
                    removable := segment.start
                    + np.flatnonzero(is_shared[segment] & is_retained[segment])
                ):
                    width = (
                        _UNBOUNDED_WIDTH
                        if repeat_free
                        else segment.stop - segment.start
                    )
                    yield segment, width, segment.start + np.flatnonzero(
                        levels[segment] == level
                    ), removable


def _find_candidate_segments(
    tokens: np.ndarray,
    is_shared: np.ndarray,
    repeat_free: bool,
    search: PassageSearchConfig,
) -> Iterator[slice]:
    """Yield segments covering any match with a source sharing at most the ``is_shared`` tokens."""
    threshold = search.min_similarity
    shared_positions = np.flatnonzero(is_shared)
    # The source span has at least the shared tokens, or one per position if it is repeat-free.
    shared_gain, position_cost = (1, threshold) if repeat_free else (1 - threshold, 0)
    gaps = np.flatnonzero(2 * (np.diff(shared_positions) - 1) >= search.min_tokens)
    for chain in np.split(shared_positions, gaps + 1):
        if len(chain) < threshold * search.min_tokens:
            continue
        offset = chain[0]
        span = slice(chain[0], chain[-1] + 1)
        positions = chain - offset
        previous = find_previous_occurrences(tokens[span])
        gains = (
            np.where(is_shared[span], shared_gain, -threshold) * (previous < 0)
            - position_cost
        )
        # A repeated token also counts for spans that start after its previous occurrence.
        repeats = positions[previous[positions] >= 0]
        n_repeats = np.searchsorted(np.sort(previous[repeats]), positions)
        n_repeats -= np.searchsorted(repeats, positions)
        ends = offset + find_furthest_ends(gains, positions, shared_gain * n_repeats)
        meets_min_length = ends - chain >= search.min_tokens
        starts = chain[meets_min_length]
        max_ends = np.maximum.accumulate(ends[meets_min_length])
        is_range_start = starts > np.append(-1, max_ends)[:-1]
        yield from map(
            slice,
            starts[is_range_start].tolist(),
            max_ends[np.roll(is_range_start, -1)].tolist(),
        )


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    batch_starts = np.flatnonzero(run_starts(np.cumsum(sizes) // _ITEMS_PER_BATCH))
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(sizes)]))


def _words(regions: pa.Table) -> Words:
    return Words(pc.ascii_lower(regions["excerpt"].combine_chunks()))
