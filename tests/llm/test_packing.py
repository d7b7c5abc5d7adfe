import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelfit.llm.best_two_fit import best_two_fit
from reelfit.llm.jobs import pack_sequences
from reelfit.llm.packing import pack_documents, assign_pieces_to_sequences
from reelfit.llm.tables import read_table
from reelfit.llm.vocabulary import LOSSLESS_VOCABULARY, vocabulary_path
from reelfit.runtime.session import create_small_dataframe
from tests.compare import max_partition_fraction, tuples
from tests.llm import corpus


def pack_lengths(lengths, capacity: int) -> list[tuple[int, ...]]:
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [pattern for pattern, repeats in patterns for _ in range(repeats)]


def reference_pack_lengths(lengths, capacity: int) -> list[tuple[int, ...]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        gap = capacity - sum(items[:-1])
        pairs = [
            pair for pair in combinations(remaining, 2) if items[-1] < sum(pair) <= gap
        ]
        if pairs and len(items) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, items.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            items += pair
        bins.append(tuple(items))
    return bins


def reference_split_documents(texts, max_length: int) -> list[list[bytes]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(LOSSLESS_VOCABULARY))
    documents = []
    for text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = reversed(range(len(token_ids), 0, -max_length))
        documents.append(
            [token_ids[max(end - max_length, 0) : end].tobytes() for end in ends]
        )
    return documents


def sequence_lengths(rows, capacity: int) -> list[tuple[int, ...]]:
    """Return piece lengths per sequence, asserting pieces are contiguous from 0 and within capacity."""
    sequences = defaultdict(tuple)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id] += (row.length,)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=9),
    st.integers(30, 45),
)
def test_histogram_packing_matches_per_item_reference(counts, capacity):
    lengths = list(Counter(counts).elements())
    assert pack_lengths(lengths, capacity) == reference_pack_lengths(lengths, capacity)


def test_swapping_one_item_for_two_shorter_items_saves_bins():
    # Greedy packing alone needs 3 bins of (4, 4) and 4 bins of (3, 3, 3).
    assert pack_lengths([4] * 6 + [3] * 12, 10) == [(4, 3, 3)] * 6


def test_pattern_count_does_not_grow_with_item_count():
    counts = np.random.default_rng(0).integers(10**11, size=2049) // np.arange(1, 2050)
    counts[0] = 0
    patterns = list(best_two_fit(counts))
    packed_counts = np.zeros_like(counts)
    for lengths, repeats in patterns:
        np.add.at(packed_counts, list(lengths), repeats)
    assert len(patterns) < 2 * 2048 and packed_counts.tolist() == counts.tolist()


def test_packs_each_piece_of_edge_case_documents_exactly_once(spark):
    boundary_texts = ["a" + " a" * n for n in (13, 14, 15, 30, 31)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *boundary_texts,
        "x <|endoftext|>",
        corpus.generate_text(0, 20_000),
    ]
    doc_ids = [*range(len(texts)), 3, 3, None]
    texts += ["one", "another text", "no id"]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts, doc_ids), "cut", "length"
    )
    sequences = pack_documents(docs, vocabulary_path(LOSSLESS_VOCABULARY), 16).collect()
    actual = Counter(
        (
            piece.doc_id,
            piece.piece,
            row.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in sequences
        for piece in row.pieces
    )
    expected = zip(doc_ids, reference_split_documents(texts, 16))
    assert actual == Counter(
        (doc_id, *piece) for doc_id, pieces in expected for piece in enumerate(pieces)
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens <= 64 for row in sequences)
    assert (
        pack_documents(docs.limit(0), vocabulary_path(LOSSLESS_VOCABULARY)).collect()
        == []
    )


def test_skewed_pieces_are_spread_across_partitions(spark, no_broadcasts):
    pieces = spark.range(9000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 7, id % 50) AS length",
    )
    assigned = assign_pieces_to_sequences(
        corpus.with_conflicting_columns(pieces, "position", "offset"), 50
    )
    assert max_partition_fraction(
        assigned
    ) < 0.3 and corpus.conflicting_columns_preserved(assigned)
    rows = assigned.collect()
    assert sequence_lengths(rows, 50) == pack_lengths([row.length for row in rows], 50)
    reassigned = assign_pieces_to_sequences(pieces.repartition(3), 50)
    assert tuples(reassigned) == tuples(assigned.select(reassigned.columns))


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 50"):
        assign_pieces_to_sequences(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            50,
        )


def test_job_packs_all_pieces_with_near_optimal_sequence_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents").collect()
    packed = pack_sequences(spark, data_dir)
    expected = [
        (
            doc.doc_id,
            i,
            sum(map(len, pieces[:i])) // 4,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        for doc, pieces in zip(
            docs, reference_split_documents([doc.text for doc in docs], 2048)
        )
        for i, token_bytes in enumerate(pieces)
    ]
    assert tuples(packed["doc_id", "piece", "start", "length", "ids_crc32"]) == Counter(
        expected
    )
    sequences = sequence_lengths(packed.collect(), 2048)
    assert len(sequences) <= 1.01 * sum(map(sum, sequences)) / 2048
