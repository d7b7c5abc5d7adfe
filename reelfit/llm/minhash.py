"""MinHash signatures of shingle sets, and pairwise comparison within a tile of bounded size."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelfit.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    lists,
    ranges,
    to_byte_buffer,
    segment_sum,
)
from reelfit.llm.words import Words, combine_hashes, segment_unique, hash_multipliers

_SIGNATURE_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets of similarity ``s`` share no band with probability ``(1 - s**band_size)**n_bands``.
    By default that is 3e-6 at 0.8 and 7e-9 at 0.85.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError(
                f"min_percent must be above 0 and at most 100, not {self.min_percent}"
            )

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's shingle set with its size, digest, band keys and signature."""
        shingles = Words(pc.ascii_lower(texts)).shingles(self.shingle_words)
        shingle_hashes, offsets = segment_unique(*shingles)
        min_hashes = self._minima(shingle_hashes, offsets)
        bands = combine_hashes(min_hashes.reshape(self.band_size, self.n_bands, -1))
        # One byte of each MinHash value is enough to estimate similarity.
        signatures = (min_hashes.T >> np.uint64(24)).astype(np.uint8).ravel()
        row_offsets = np.arange(len(texts) + 1)
        return {
            "n_shingles": np.diff(offsets),
            "shingles": lists(shingle_hashes.view(np.int64), offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(shingle_hashes, offsets[1:-1])
            ],
            "bands": lists(bands.T.ravel().view(np.int64), row_offsets * self.n_bands),
            "signature": from_byte_buffer(signatures, row_offsets * len(min_hashes)),
        }

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges that give the same connected components as all similar pairs in the tile.

        Sets marked ``probes`` are compared with the unmarked sets, or with each other if all are
        marked. Pairs that are already connected, by ``root`` or within the tile, are skipped. The
        rest are filtered by signature, then verified by exact Jaccard similarity.
        """
        tile = tile.combine_chunks()
        roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        is_probe = tile["probes"].to_numpy()
        shingle_sets = tile["shingles"].chunk(0)
        signatures = to_byte_buffer(tile["signature"].chunk(0))[0].reshape(
            len(tile), -1
        )
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        encoded = shingle_sets.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_probe = np.zeros(len(encoded.dictionary), bool)

        parents = np.arange(len(roots))
        pending = is_probe.copy() if is_probe.all() else ~is_probe
        for probe in np.flatnonzero(is_probe):
            pending[probe] = False
            components = parents[labels]
            candidates = np.flatnonzero(pending & (components != components[probe]))
            n_matching = (signatures[candidates] == signatures[probe]).sum(axis=1)
            candidates = candidates[n_matching >= self._min_agreeing()]
            if not len(candidates):
                continue
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = True
            is_shared = in_probe[codes[ranges(offsets[candidates], sizes[candidates])]]
            in_probe[probe_codes] = False
            n_shared = segment_sum(is_shared, lengths_to_offsets(sizes[candidates]))
            is_similar = 100 * n_shared >= self.min_percent * (
                sizes[probe] + sizes[candidates] - n_shared
            )
            to_merge = np.append(components[candidates[is_similar]], components[probe])
            parents[np.isin(parents, to_merge)] = to_merge.min()

        is_merged = parents != np.arange(len(roots))
        return pa.table({"a": roots[is_merged], "b": roots[parents[is_merged]]})

    def _minima(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash matrix, with one row per hash function and one column per set."""
        multipliers = hash_multipliers(self.n_bands * self.band_size, self.seed)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(multipliers), len(offsets) - 1), np.uint64)
        starts = offsets[non_empty]
        hashed = np.empty_like(shingle_hashes)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingle_hashes, multiplier, out=hashed), starts
            )
        return min_hashes

    def _min_agreeing(self) -> float:
        """Return a signature match count that a pair at the threshold almost always reaches."""
        n_hashes = self.n_bands * self.band_size
        similarity = self.min_percent / 100
        stddev = math.sqrt(n_hashes * similarity * (1 - similarity))
        return n_hashes * similarity - _SIGNATURE_DEVIATIONS * stddev
