"""Cross-tokenizer alignment for transferring labels or logits between models.

Both tokenizers encode the text with a leading space. A token from A and a token from B that end at
the same byte offset form a *link*. Each link ends a *group*: the shortest span of tokens on each
side that covers the same bytes. Group boundaries are computed by :mod:`reelfit.llm.lockstep`.
Text is never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.batches import (
    SliceTransform,
    lengths_to_offsets,
    from_byte_buffer,
    lists,
    map_slices,
    to_byte_buffer,
    segment_sum,
)
from reelfit.llm.columns import text_or_empty, with_struct_fields
from reelfit.llm.fragments import Encoder
from reelfit.llm.lockstep import TokenBatch, find_aligned_boundaries, mask_texts
from reelfit.llm.vocabulary import Vocabulary, load_vocabulary

_OPTIONAL_COLUMNS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_cuts": "array<int>",
    "b_cuts": "array<int>",
    "groups": "string",
    "links": "binary",
}
# Separator after an id in ``groups``: within a side, end of side A, end of side B, end of text.
_SEPARATORS = (",", "|", ";", "")
_SPACE_MARKER = "▁"


class Aligner:
    """Align two tokenizers, each from a byte-level BPE ``.json`` or SentencePiece ``.model`` file.

    Special token strings in the input are treated as plain text. Both tokenizers are broadcast.
    """

    def __init__(self, spark: SparkSession, a_file: str, b_file: str):
        self._a = _Tokenizer(spark, a_file)
        self._b = _Tokenizer(spark, b_file)
        fits_uint32 = self._a.n_ids * self._b.n_ids <= 1 << 32
        self._link_type = np.dtype("<u4" if fits_uint32 else "<u8")

    def align(
        self,
        docs: DataFrame,
        columns: Sequence[str] = ("a_ids", "b_ids", "a_cuts", "b_cuts"),
    ) -> DataFrame:
        """Align each ``text``, adding ``n_a``, ``n_b``, ``n_groups`` and the requested ``columns``.

        - ``a_ids``, ``b_ids``: token ids.
        - ``a_cuts``, ``b_cuts``: the exclusive end token offset of each group. The last token on
          each side forms the group's link, so there is one link per group.
        - ``groups``: the token ids of all groups as a string, e.g. ``1,2|7;3|8,9``.
        - ``links``: linked id pairs, packed for :meth:`count_links` and :meth:`support`.

        Text that is null, empty or does not round-trip through both tokenizers yields no tokens
        or groups. Text is never truncated, duplicate rows get identical results, and empty input
        produces empty output. Other columns pass through unless overwritten by an output column.
        """
        optional_fields = [f"{name} {_OPTIONAL_COLUMNS[name]}" for name in columns]
        schema = ", ".join(["n_a long, n_b long, n_groups long", *optional_fields])

        def make_transform() -> SliceTransform:
            encode_a = self._a.start()
            encode_b = self._b.start()
            id_strings = _build_id_strings(
                max(self._a.n_ids, self._b.n_ids) if "groups" in columns else 0
            )

            def align_slice(texts: pa.Array) -> dict:
                (a, a_lossless), (b, b_lossless) = encode_a(texts), encode_b(texts)
                is_alignable = (
                    a_lossless & b_lossless & (np.diff(to_byte_buffer(texts)[1]) > 0)
                )
                groups = _AlignmentGroups(
                    mask_texts(a, is_alignable), mask_texts(b, is_alignable)
                )
                result = groups.ids_and_cuts()
                if "groups" in columns:
                    result["groups"] = groups.as_text(id_strings)
                if "links" in columns:
                    result["links"] = groups.packed_links(
                        self._b.n_ids, self._link_type
                    )
                return result

            return align_slice

        return with_struct_fields(
            docs, map_slices(text_or_empty().cast("binary"), schema, make_transform)
        )

    def count_links(self, aligned_df: DataFrame) -> DataFrame:
        """Count each id pair in ``links`` across all rows, returning ``a_id, b_id, n_links``.

        Counts are pre-aggregated per partition, so even a hot key shuffles only one row per task.
        Duplicate rows are all counted. Null ``links`` and empty input contribute no counts.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = []
            for batch in batches:
                value_counts = pc.value_counts(
                    self._unpacked(batch["links"])[0]
                ).flatten()
                counts = pa.table(
                    [array.cast(pa.int64()) for array in value_counts], ["link", "n"]
                )
                grouped = pa.concat_tables([*totals, counts]).group_by(
                    "link", use_threads=False
                )
                totals = [
                    grouped.aggregate([("n", "sum")]).rename_columns(["link", "n"])
                ]
            for table in totals:
                yield from table.to_batches()

        partial_counts = aligned_df.select("links").mapInArrow(
            count_partition, "link long, n long"
        )
        counts_df = partial_counts.groupBy("link").agg(F.sum("n").alias("n_links"))
        n_ids = self._b.n_ids
        return counts_df.selectExpr(
            f"link div {n_ids} AS a_id", f"link % {n_ids} AS b_id", "n_links"
        )

    def support(self, aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Add support metrics for each row's ``links``, using the output of :meth:`count_links`.

        ``n_links`` is the number of links and ``count_sum`` is the sum of their counts. ``n_best``
        is the number with the highest count for their B id, including ties. Pairs missing from
        ``counts_df`` contribute only to ``n_links``. Rows without links get zeros, and the three
        metrics overwrite existing columns of the same names.

        The counts are safe to broadcast because their size is bounded by the vocabularies: one
        token in a link is a suffix of the other, so the number of distinct pairs is at most
        roughly the total byte length of the vocabulary tokens.
        """
        a_ids, b_ids, n_links = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        max_counts = np.zeros(self._b.n_ids, np.int64)
        np.maximum.at(max_counts, b_ids, n_links)
        pairs = (a_ids * self._b.n_ids + b_ids).astype(self._link_type)
        # Append a sentinel entry for unknown pairs, which get_indexer maps to -1.
        lookup = (
            pairs,
            np.append(n_links, 0),
            np.append(n_links == max_counts[b_ids], False),
        )
        broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(lookup)

        def make_transform() -> SliceTransform:
            known_pairs, pair_counts, is_best = broadcast_lookup.value
            pair_index = pd.Index(known_pairs)

            def score_slice(packed: pa.Array) -> dict:
                links, offsets = self._unpacked(packed)
                indices = pair_index.get_indexer(links)
                return {
                    "n_links": np.diff(offsets),
                    "n_best": segment_sum(is_best[indices], offsets),
                    "count_sum": segment_sum(pair_counts[indices], offsets),
                }

            return score_slice

        schema = "n_links long, n_best long, count_sum long"
        return with_struct_fields(
            aligned_df, map_slices(F.col("links"), schema, make_transform)
        )

    def _unpacked(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(packed)
        return data.view(self._link_type), offsets // self._link_type.itemsize


class _Tokenizer:
    """A broadcast tokenizer and its id-to-bytes lookup table."""

    def __init__(self, spark: SparkSession, path: str):
        if path.endswith(".json"):
            vocabulary = load_vocabulary(path)._replace(added_tokens={})
            model = tuple(vocabulary)
            token_bytes = vocabulary.spellings
        else:
            model = Path(path).read_bytes()
            token_bytes = _get_piece_bytes(
                sentencepiece.SentencePieceProcessor(model_proto=model)
            )
        self.n_ids = len(token_bytes)
        self._shared = spark.sparkContext.broadcast((model, token_bytes))

    def start(self) -> Callable[[pa.Array], tuple[TokenBatch, np.ndarray]]:
        """Build a per-task encoder returning tokens and a round-trip flag for each text.

        The flag is true if the tokens decode exactly to the text with a leading space.
        """
        model, token_bytes = self._shared.value
        id_to_bytes = pa.array(token_bytes, pa.binary())
        byte_lengths = np.array(list(map(len, token_bytes)))
        encode_ids = (
            _make_sentencepiece_encoder(model)
            if isinstance(model, bytes)
            else _make_bpe_encoder(model)
        )

        def encode(texts: pa.Array) -> tuple[TokenBatch, np.ndarray]:
            ids, offsets = encode_ids(texts)
            is_lossless = pc.equal(
                pc.binary_join(lists(id_to_bytes.take(ids), offsets), b""),
                _prepend_space(texts),
            )
            tokens = TokenBatch(ids.astype(np.int32), byte_lengths[ids], offsets)
            return tokens, is_lossless.to_numpy(zero_copy_only=False)

        return encode


class _AlignmentGroups:
    """Token alignment for a slice of texts, with conversions to each output format."""

    def __init__(self, a: TokenBatch, b: TokenBatch):
        self._a, self._b = a, b
        self._a_last, self._b_last = find_aligned_boundaries(a, b)
        self._bounds = np.searchsorted(self._a_last, a.bounds)

    def ids_and_cuts(self) -> dict:
        result = {"n_groups": np.diff(self._bounds)}
        for side, tokens, last_idx in (
            ("a", self._a, self._a_last),
            ("b", self._b, self._b_last),
        ):
            group_ends = (
                last_idx + 1 - np.repeat(tokens.bounds[:-1], result["n_groups"])
            )
            result[f"n_{side}"] = np.diff(tokens.bounds)
            result[f"{side}_ids"] = lists(tokens.ids, tokens.bounds)
            result[f"{side}_cuts"] = lists(group_ends, self._bounds)
        return result

    def packed_links(self, n_b_ids: int, link_type: np.dtype) -> pa.Array:
        pairs = (
            self._a.ids[self._a_last].astype(np.int64) * n_b_ids
            + self._b.ids[self._b_last]
        )
        return from_byte_buffer(
            pairs.astype(link_type), self._bounds * link_type.itemsize
        )

    def as_text(self, id_strings: pa.Array) -> pa.Array:
        a, b = self._a, self._b
        a_indices = a.ids * len(_SEPARATORS)
        b_indices = b.ids * len(_SEPARATORS)
        a_indices[self._a_last] += 1
        b_indices[self._b_last] += 2
        b_indices[b.bounds[1:][np.diff(b.bounds) > 0] - 1] += 1

        group_sizes = np.diff(
            np.column_stack([self._a_last, self._b_last]), axis=0, prepend=-1
        )
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        interleaved = np.empty(len(is_b), np.int32)
        interleaved[~is_b], interleaved[is_b] = a_indices, b_indices
        data, offsets = to_byte_buffer(id_strings.take(interleaved))
        return from_byte_buffer(data, offsets[a.bounds + b.bounds])


def _make_bpe_encoder(vocabulary_fields: tuple) -> Callable:
    encoder = Encoder(Vocabulary(*vocabulary_fields))
    return lambda texts: encoder.encode(_prepend_space(texts))


def _make_sentencepiece_encoder(model: bytes) -> Callable:
    """Build a SentencePiece encoder. The library adds the leading space automatically."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = processor.encode(texts.to_pylist(), num_threads=1)
        offsets = lengths_to_offsets(list(map(len, ids)))
        return np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets

    return encode


def _get_piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Return each piece's bytes, decoding byte pieces such as ``<0x0A>`` and space markers."""
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(
            map(processor.id_to_piece, range(len(processor)))
        )
    ]


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(b" ", texts, b"")


def _build_id_strings(n_ids: int) -> pa.Array:
    """Build a string lookup table of every decimal token id followed by each separator."""
    strings = (
        f"{token_id}{separator}"
        for token_id in range(n_ids)
        for separator in _SEPARATORS
    )
    return pa.array(strings, pa.large_string())
