import json
import random
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelfit.llm import bpe, fragments
from reelfit.llm.fragments import Encoder
from reelfit.llm.jobs import tokenize_documents
from reelfit.llm.tables import read_table
from reelfit.llm.vocabulary import (
    LOSSLESS_VOCABULARY,
    WORD_VOCABULARY,
    load_vocabulary,
    vocabulary_path,
)
from reelfit.runtime.session import create_small_dataframe
from tests.llm import corpus

TRICKY_TEXTS = [
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|end",
    "oftext|> it's I'LL 'd ''s 12345 3.14",
    "x \u00a0 \u00a0 y  \n\n\n z \u2003 w\t\t",
    "a" * 5001,
    "".join(random.Random(1).choices("etaoinshr", k=30_000)),
    "!" * 777 + "ab" * 300,
    corpus.generate_text("long", 250_000),
]


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, LOSSLESS_VOCABULARY])
def path(request) -> str:
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(load_vocabulary(path))


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_tokenizer(spark, path, library):
    texts = [*corpus.EDGE_CASE_TEXTS, *TRICKY_TEXTS, *corpus.EDGE_CASE_TEXTS]
    rows = corpus.collect_sorted(
        bpe.decode(bpe.encode(corpus.create_documents_df(spark, texts), path), path)
    )
    for row, text in zip(rows, texts, strict=True):
        ids = reference_encode(library, text)
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


_TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\u00a0", "\u2003", "'s", "the", "\u0301", "<|endoftext|>"]
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | _TEXT_FRAGMENTS).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_unicode_tokenization_matches_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_encode(library, text) for text in texts]


def test_ascii_tokenization_matches_reference_tokenizer(encoder, library):
    rng = random.Random(2)
    char_classes = [
        string.ascii_letters,
        string.digits,
        string.punctuation,
        string.whitespace,
        "'st\x1c",
    ]
    text = "".join(rng.choice(rng.choice(char_classes)) for _ in range(200_000))
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(
        library, text
    )


def test_pattern_needing_more_than_pairwise_context_bypasses_lookup_tables(tmp_path):
    config = json.loads(Path(vocabulary_path(WORD_VOCABULARY)).read_text())
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"\S{1,3}"}
    config_path = tmp_path / "altered.json"
    config_path.write_text(json.dumps(config))
    text = corpus.generate_text(3, 50)
    ids, _ = Encoder(load_vocabulary(config_path)).encode(pa.array([text]))
    assert ids.tolist() == reference_encode(Tokenizer.from_file(str(config_path)), text)


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(fragments, "_MAX_REMEMBERED_BYTES", 100)
    for text in (
        corpus.generate_text(1, 40),
        corpus.generate_text(1, 60) + "<|endoftext|>",
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(
            library, text
        )


def test_joinable_byte_pairs_match_pairs_within_tokens():
    vocabulary = load_vocabulary(vocabulary_path(LOSSLESS_VOCABULARY))
    tokens = set(vocabulary.spellings) - set(vocabulary.added_tokens)
    expected_pairs = {pair for token in tokens for pair in zip(token, token[1:])}
    assert set(map(tuple, np.argwhere(vocabulary.joinable))) == expected_pairs


def test_lossless_vocabulary_round_trips_text(spark):
    docs_df = corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS)
    rows = bpe.encode(
        docs_df, vocabulary_path(LOSSLESS_VOCABULARY), read_back=True
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decode_skips_invalid_token_ids(spark, path, library):
    rows = [(0, None), (1, []), (2, [None, -5, 10**6, 600]), (3, [127])]
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>"), path
    )
    expected = ["", "", library.decode([600]), library.decode([127])]
    assert [row.decoded for row in corpus.collect_sorted(decoded_df)] == expected


def test_encode_preserves_other_columns_and_handles_empty_input(spark, path):
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, ["a b"], [None]), "N_TOKENS"
    )
    encoded_df = bpe.encode(docs_df, path)
    assert (
        corpus.conflicting_columns_preserved(encoded_df)
        and encoded_df.first().n_tokens == 2
    )
    assert bpe.encode(docs_df.limit(0), path).collect() == []


def test_rejects_vocabulary_with_add_prefix_space(tmp_path):
    config = json.loads(Path(vocabulary_path(LOSSLESS_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        load_vocabulary(tmp_path / "altered.json")


def test_tokenize_documents_job_matches_reference_digests(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    docs = corpus.collect_sorted(read_table(spark, data_dir, "documents"))
    for row, doc in zip(
        corpus.collect_sorted(tokenize_documents(spark, data_dir)), docs, strict=True
    ):
        ids = reference_encode(tokenizer, doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False)
        assert row == (
            doc.doc_id,
            len(ids),
            corpus.sha256(packed),
            corpus.sha256(decoded),
        )


def test_decode_preserves_other_columns_and_handles_empty_input(spark):
    path = vocabulary_path(LOSSLESS_VOCABULARY)
    encoded_df = bpe.encode(
        corpus.create_documents_df(spark, ["two words"] * 2, [None] * 2), path
    )
    decoded_df = bpe.decode(
        corpus.with_conflicting_columns(encoded_df, "decoded"), path
    )
    assert [row.decoded for row in decoded_df.collect()] == ["two words"] * 2
    assert corpus.conflicting_columns_preserved(decoded_df)
    assert bpe.decode(encoded_df.limit(0), path).collect() == []
