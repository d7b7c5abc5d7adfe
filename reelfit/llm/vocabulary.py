"""Load byte-level BPE vocabularies from Hugging Face ``tokenizers`` JSON files."""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
from tokenizers import Tokenizer

from reelfit.llm.word_splitting import byte_alphabet, build_plain_byte_tables

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_VOCABULARY = "word_bpe_49k.json"
LOSSLESS_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Preprocessing steps that never cross whitespace, so text can safely be chunked there first.
_LOCAL_STEPS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "ignore_merges",
    "add_prefix_space",
    "single_word",
    "lstrip",
    "rstrip",
    "normalized",
)


class Vocabulary(NamedTuple):
    """Encoding and decoding data. Its size depends on the tokenizer file, not on the corpus."""

    normalizer: Any
    pre_tokenizer: Any
    # ASCII fast-path lookup tables for the two steps above; see :mod:`reelfit.llm.word_splitting`.
    plain_tables: tuple[np.ndarray, np.ndarray]
    added_tokens: dict[bytes, int]
    # Token ID of each byte within a word and at the end of a word, respectively.
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    # One (left ID, right ID, merged ID) row per merge, ordered by rank.
    merges: np.ndarray
    # ``joinable[a, b]``: whether byte ``a`` is followed by byte ``b`` inside any token.
    joinable: np.ndarray
    # Decoded bytes for each token ID, and the separator inserted between decoded tokens.
    spellings: list[bytes]
    separator: bytes


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"pass the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, ignoring its truncation, padding and post-processing settings."""
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    _check_supported(config)
    ids = config["model"]["vocab"]
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    alphabet = byte_alphabet()
    to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}

    def token_to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    # Two adjacent bytes can only end up in the same token at the boundary of a merge.
    joinable = np.zeros((256, 256), bool)
    for left, right in pairs:
        joinable[to_latin1[ord(left[-1])], to_latin1[ord(right[0])]] = True

    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    decode_token = token_to_bytes if config["decoder"] else str.encode
    id_to_bytes = {token_id: decode_token(token) for token, token_id in ids.items()}
    id_to_bytes.update(
        {token_id: content for content, token_id in added_tokens.items()}
    )
    tokenizer = Tokenizer.from_str(raw_json)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    return Vocabulary(
        normalizer=normalizer,
        pre_tokenizer=pre_tokenizer,
        plain_tables=build_plain_byte_tables(
            normalizer, pre_tokenizer, _get_preprocessing_steps(config)
        ),
        added_tokens=added_tokens,
        byte_ids=np.array([ids[char] for char in alphabet]),
        last_byte_ids=np.array([ids[char + word_suffix] for char in alphabet]),
        merges=np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3),
        joinable=joinable,
        spellings=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        separator=b"" if config["decoder"] else b" ",
    )


def _check_supported(config: dict) -> None:
    steps = _get_preprocessing_steps(config)
    step_types = {step["type"] for step in steps}
    decoder_types = {step["type"] for step in _flatten_steps(config["decoder"])}
    if config["model"]["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("the vocabulary is not byte-level BPE")
    sections = [config["model"], *steps, *config["added_tokens"]]
    unsupported = (step_types - _LOCAL_STEPS) | (decoder_types - {"ByteLevel"})
    unsupported |= {
        key for key in _UNSUPPORTED_OPTIONS for section in sections if section.get(key)
    }
    if unsupported:
        raise ValueError(
            f"the vocabulary uses unsupported settings: {sorted(unsupported)}"
        )


def _get_preprocessing_steps(config: dict) -> list[dict]:
    return [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in next(value for value in step.values() if isinstance(value, list)):
            yield from _flatten_steps(child)
    elif step:
        yield step
