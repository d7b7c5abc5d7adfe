"""Filter out documents that are too short or too repetitive.

A suffix array over a document's words finds all its maximal repeats, of any length, at once.
The rules limit the fraction of the document they cover and the length of the longest one. Each
document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices, segment_max, segment_sum
from reelfit.llm.columns import WHITESPACE, text_or_empty, with_struct_fields
from reelfit.llm.suffix_array import find_maximal_repeats
from reelfit.llm.words import Words

SYMBOLS = "#*$%&|<>"

_REPEAT_METRICS_SCHEMA = (
    "n_words long, n_repeat_words long, n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must satisfy. All lengths are in words."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 5
    max_covered_percent: int = 40
    max_repeat_words: int = 200


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside a repeat of at least ``window_words``.
    - ``n_covered_words``: words inside a repeat of at least ``min_repeat_words``.
    - ``longest_repeat``: length of the longest word sequence that occurs at least twice.
    - ``base_failed``: too few words, or ``n_repeat_words`` above ``max_window_percent``.
    - ``kept``: not ``base_failed``, and within ``max_covered_percent`` and ``max_repeat_words``.

    Occurrences may overlap, and the first is counted too. A value equal to a threshold passes. Null
    or empty text has no words and fails. Long text is not truncated, duplicate rows get identical
    results, and empty input gives empty output. Other columns pass through, unless an output column
    of the same name overwrites them.
    """
    text = text_or_empty()
    repeat_metrics = map_slices(
        text, _REPEAT_METRICS_SCHEMA, lambda: partial(_measure_repeats, rules=rules)
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (
        100 * F.col("n_covered_words") > rules.max_covered_percent * n_words
    ) | (F.col("longest_repeat") > rules.max_repeat_words)
    return with_struct_fields(docs, repeat_metrics).withColumns(
        {
            "word_chars": F.length(_remove_characters(text, WHITESPACE)).cast("long"),
            "n_symbols": (
                F.length(text) - F.length(_remove_characters(text, SYMBOLS))
            ).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_repetitive,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with their columns unchanged."""
    evaluated_df = evaluate_quality_rules(
        docs.select(F.struct("*").alias("row"), "text"), rules
    )
    return evaluated_df.where("kept").select("row.*")


def _remove_characters(text: Column, characters: str) -> Column:
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def _measure_repeats(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Compute a batch's repeat metrics with one suffix array, using disjoint word ids per text."""
    words = Words(texts)
    encoded = words.encoded()
    vocab_offsets = words.per_word(np.arange(len(texts)) * len(encoded.dictionary))
    starts, lengths = find_maximal_repeats(vocab_offsets + encoded.indices.to_numpy())

    def count_covered_words(min_length: int) -> np.ndarray:
        meets_min_length = lengths >= min_length
        repeat_starts = starts[meets_min_length]
        repeat_ends = (starts + lengths)[meets_min_length]
        newly_covered = np.minimum(
            repeat_ends - repeat_starts, np.diff(repeat_ends, prepend=0)
        )
        return segment_sum(newly_covered, np.searchsorted(repeat_starts, words.bounds))

    return {
        "n_words": words.counts,
        "n_repeat_words": count_covered_words(rules.window_words),
        "n_covered_words": count_covered_words(rules.min_repeat_words),
        "longest_repeat": segment_max(lengths, np.searchsorted(starts, words.bounds)),
    }
