"""Stylometric text features that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa

from reelfit.llm.batches import run_starts, segment_sum
from reelfit.llm.words import Words, combine_hashes, segment_unique

# Each class yields one feature: the fraction of the text made up of its characters.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&@^~=+_\\",
    "|<>[]{}/",
    "\"'()-",
)

N_FEATURES = len(CHARACTER_CLASSES) + 9

_IN_CLASS = np.array(
    [[chr(byte) in chars for chars in CHARACTER_CLASSES] for byte in range(256)], int
)
_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_SHORT_WORD_BYTES = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``N_FEATURES`` features over each full text. Empty texts yield all zeros."""
    words = Words(texts)
    text_bytes = np.split(words.data, words.text_bounds[1:-1])
    class_counts = (
        np.array([np.bincount(data, minlength=256) for data in text_bytes]) @ _IN_CLASS
    )
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sum(values, words.bounds) / n_words

    def duplicate_ratio(values: np.ndarray) -> np.ndarray:
        return (
            words.counts - np.diff(segment_unique(values, words.bounds)[1])
        ) / n_words

    lengths = words.ends - words.starts
    hashes = words.hashes()
    positions = np.arange(len(hashes)) - words.per_word(words.bounds[:-1])
    trigrams = combine_hashes(
        np.roll(hashes, lag) * (positions >= lag) for lag in range(3)
    )
    ratios = [
        *(class_counts.T / np.maximum(np.diff(words.text_bounds), 1)),
        mean_over_words(lengths <= _SHORT_WORD_BYTES),
        mean_over_words(~_IS_LETTER[words.data[words.starts]]),
        mean_over_words(~_IS_LETTER[words.data[words.ends - 1]]),
        mean_over_words(~run_starts(hashes) & (positions > 0)),
        duplicate_ratio(hashes),
        duplicate_ratio(trigrams),
    ]
    mean_length = mean_over_words(lengths)
    std_length = np.sqrt(np.maximum(mean_over_words(lengths**2) - mean_length**2, 0))
    return np.column_stack(
        [*ratios, *np.log1p([words.counts, mean_length, std_length])]
    )
