from collections import Counter
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelfit.llm import lockstep
from reelfit.llm.alignment import Aligner
from reelfit.llm.batches import lengths_to_offsets
from reelfit.llm.jobs import align_tokenizers
from reelfit.llm.lockstep import TokenBatch, find_aligned_boundaries
from reelfit.llm.tables import read_table
from reelfit.llm.vocabulary import (
    LOSSLESS_VOCABULARY,
    PIECE_VOCABULARY,
    vocabulary_path,
)
from reelfit.runtime.session import create_small_dataframe
from tests.compare import tuples
from tests.llm import corpus

# Synthetic inputs: literal special tokens, tokenizer B's space marker, and repeated whitespace.
AWKWARD = ["<|endoftext|> <s></s><unk><0x41>", "a▁b", "  two\n\n\tit's   ", "x" * 5000]


@cache
def tokenizers() -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(vocabulary_path(LOSSLESS_VOCABULARY))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(PIECE_VOCABULARY)
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Split both encodings at shared token boundaries. Each character of an A token is one byte."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    a_index, b_index = (
        {offset: i for i, offset in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    boundaries = sorted(a_index.keys() & b_index.keys())
    return [
        (a_ids[a_index[lo] : a_index[hi]], b_ids[b_index[lo] : b_index[hi]])
        for lo, hi in pairwise(boundaries)
    ]


def serialize_id_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


@pytest.fixture(scope="module")
def aligner(spark) -> Aligner:
    return Aligner(
        spark, *map(vocabulary_path, (LOSSLESS_VOCABULARY, PIECE_VOCABULARY))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=30)),
    st.integers(1, 9),
)
def test_lockstep_merge_links_tokens_with_equal_end_offsets(texts, lane_tokens):
    # Each text has a pair of flags per byte: whether an A token and a B token end there.
    terminated_texts = [[*text, (True, True)] if text else [] for text in texts]
    ends = [
        [
            offset
            for offset, flags in enumerate(chain(*terminated_texts), 1)
            if flags[side]
        ]
        for side in (0, 1)
    ]
    batches = []
    for side in (0, 1):
        widths = np.diff([0, *ends[side]])
        counts = [sum(flags[side] for flags in text) for text in terminated_texts]
        batches.append(TokenBatch(widths, widths, lengths_to_offsets(counts)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lockstep, "LANE_TOKENS", lane_tokens)
        links = list(zip(*find_aligned_boundaries(*batches)))
    assert links == [
        (i, ends[1].index(end)) for i, end in enumerate(ends[0]) if end in ends[1]
    ]


def test_alignment_matches_reference_on_edge_case_and_long_texts(spark, aligner):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *AWKWARD,
        corpus.generate_text("long", 60_000),
        "one",
        None,
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts), "n_a", "groups"
    )
    aligned_df = aligner.align(
        docs_df, ["a_ids", "b_ids", "a_cuts", "b_cuts", "groups"]
    )
    rows = corpus.collect_sorted(aligned_df)
    for row, groups in zip(rows, map(plain_groups, texts), strict=True):
        spans = pairwise([(0, 0), *zip(row.a_cuts, row.b_cuts)])
        a_ids, b_ids = row.a_ids, row.b_ids
        assert [
            (a_ids[a_start:a_end], b_ids[b_start:b_end])
            for (a_start, b_start), (a_end, b_end) in spans
        ] == groups
        assert (row.n_a, row.n_b, row.n_groups) == (len(a_ids), len(b_ids), len(groups))
        assert row.groups == serialize_id_groups(groups) and row["a.b"] == "mine"
    assert [row.text for row in rows if not row.n_a] == [None, "", "a▁b", None]


def test_duplicate_rows_are_counted_and_tied_pairs_all_rank_best(spark, aligner):
    docs_df = corpus.create_documents_df(
        spark, ["the of", "the of", "the", None], [1, 1, None, 2]
    )
    aligned_df = aligner.align(docs_df, ["links"])
    the_ids, of_ids = ((a, b) for [a], [b] in plain_groups("the of"))
    assert tuples(aligner.count_links(aligned_df)) == {
        (*the_ids, 3): 1,
        (*of_ids, 2): 1,
    }

    def compute_support(*counts: tuple) -> tuple:
        counts_df = create_small_dataframe(
            spark, counts, "a_id long, b_id long, n_links long"
        )
        return aligner.support(aligned_df, counts_df).where("doc_id = 1").first()[-3:]

    assert compute_support(
        (*the_ids, 5), (0, the_ids[1], 5), (*of_ids, 2), (0, of_ids[1], 3)
    ) == (2, 1, 7)
    assert compute_support() == (2, 0, 0)
    empty_df = aligner.align(docs_df.limit(0), ["links"])
    assert aligner.support(empty_df, aligner.count_links(empty_df)).collect() == []


def test_align_tokenizers_job_matches_reference_counts(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = corpus.collect_sorted(read_table(spark, data_dir, "documents"))
    alignments = [plain_groups(doc.text) for doc in docs]
    counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = [
        (
            doc.doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *[len(groups)] * 2,
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            corpus.sha256(serialize_id_groups(groups)) if groups else "",
        )
        for doc, groups in zip(docs, alignments)
    ]
    assert corpus.collect_sorted(align_tokenizers(spark, data_dir)) == expected
