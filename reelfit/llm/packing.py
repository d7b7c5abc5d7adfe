"""Sequence packing: bin-pack documents into training sequences, splitting only oversized ones.

Packing is solved globally rather than per partition. Spark computes a histogram of piece lengths,
and :mod:`reelfit.llm.best_two_fit` converts its ``max_tokens`` counts into slots. Pieces are then
ranked by length with a range sort, which also spreads a skewed length across partitions, and the
n-th piece is assigned to the n-th slot.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import (
    SliceTransform,
    lengths_to_offsets,
    from_byte_buffer,
    lists,
    map_slices,
    ranges,
)
from reelfit.llm.best_two_fit import best_two_fit
from reelfit.llm.bpe import broadcast_vocabulary
from reelfit.llm.columns import (
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
)
from reelfit.llm.fragments import Encoder
from reelfit.operators.ranking import with_position
from reelfit.runtime.scratch import materialize

MAX_TOKENS = 2048


def pack_documents(
    docs: DataFrame, vocabulary_file: str, max_tokens: int = MAX_TOKENS, end_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``token_ids``, ``pieces``.

    ``token_ids`` is an unpadded binary value of little-endian 32-bit integers. Each entry in
    ``pieces`` has an ``offset``, ``length``, ``doc_id`` and ``piece`` index, which a trainer can use
    to mask cross-document attention. See :func:`split_into_pieces` for edge cases.
    """
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, vocabulary_file, max_tokens, end_id), max_tokens
    )
    piece = F.struct("offset", "length", "doc_id", "piece", "token_ids")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(pieces, X'', (ids, one) -> concat(ids, one.token_ids)) AS token_ids",
        "transform(pieces, one -> struct(one.offset, one.length, one.doc_id, one.piece)) AS pieces",
    )


def split_into_pieces(
    docs: DataFrame, vocabulary_file: str, max_tokens: int = MAX_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one row per piece: ``doc_id, piece, start, length, token_ids``.

    Each text is tokenized in full and terminated with ``end_id``. Only documents longer than
    ``max_tokens`` are split; the first piece may be shorter and the rest are full length. ``start``
    is the piece's token offset within its document.

    A null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    separate document, including duplicate rows and rows with a null or duplicate id. Other columns
    are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError(f"a sequence must hold at least one token, got {max_tokens}")
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def make_transform() -> SliceTransform:
        encoder = Encoder(get_vocabulary())
        return lambda texts: {
            "pieces": _pieces(*encoder.encode(texts), max_tokens, end_id)
        }

    schema = (
        "pieces array<struct<piece int, start long, length long, token_ids binary>>"
    )
    tokenized = docs.select(
        "doc_id", map_slices(text_or_empty(), schema, make_transform).alias("cut")
    )
    return tokenized.select("doc_id", F.inline("cut.pieces"))


def assign_pieces_to_sequences(
    pieces: DataFrame, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned slots in id order, nulls first, so the result is independent of partitioning. Tied rows,
    including duplicates, each get their own slot. Raises ``ValueError`` if a length is null or
    outside 1 to ``max_tokens``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    sort_keys = {name: F.col(name) for name in ("length", "doc_id", "piece")}
    sort_keys["arrival"] = F.monotonically_increasing_id()
    materialized = materialize(nest_columns(pieces, **sort_keys))
    first_pieces, first_sequences, offsets = _build_slot_table(
        _count_by_length(materialized, max_tokens)
    )

    def assign_slots(positions: pa.Array) -> dict:
        piece_index = positions.to_numpy() - 1
        slot = np.searchsorted(first_pieces, piece_index, side="right") - 1
        repeat_index = piece_index - first_pieces[slot]
        return {
            "sequence_id": first_sequences[slot] + repeat_index,
            "offset": offsets[slot],
        }

    assignments = map_slices(
        F.col("position"), "sequence_id long, offset long", lambda: assign_slots
    )
    return unnest_columns(
        with_struct_fields(with_position(materialized, list(sort_keys)), assignments),
        "sequence_id",
        "offset",
    )


def _pieces(
    token_ids: np.ndarray, doc_offsets: np.ndarray, max_tokens: int, end_id: int
) -> pa.Array:
    terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_lengths // max_tokens)
    piece_index = ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        np.repeat(doc_lengths - (n_pieces - 1) * max_tokens, n_pieces)
        + piece_index * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    token_bytes = from_byte_buffer(
        terminated_ids, lengths_to_offsets(lengths) * terminated_ids.itemsize
    )
    fields = {
        "piece": piece_index,
        "start": ends - lengths,
        "length": lengths,
        "token_ids": token_bytes,
    }
    return lists(
        pa.record_batch(fields).to_struct_array(), lengths_to_offsets(n_pieces)
    )


def _count_by_length(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, max_tokens), F.col("length")).otherwise(
        0
    )
    counts = np.zeros(max_tokens + 1, np.int64)
    for n_tokens, n_pieces in pieces.groupBy(length).count().collect():
        counts[n_tokens] = n_pieces
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {max_tokens}")
    return counts


def _build_slot_table(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern slot's first piece index, first sequence id and offset, sorted by length."""
    slots, sequence_id = [], 0
    for lengths, repeats in best_two_fit(counts):
        slots += [
            (length, sequence_id, offset, repeats)
            for length, offset in zip(lengths, lengths_to_offsets(lengths))
        ]
        sequence_id += repeats
    _, first_sequences, offsets, repeats = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(repeats), first_sequences, offsets
