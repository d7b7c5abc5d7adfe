"""Learn PII cue words from a corpus.

The strict rules find high-confidence spans, such as phone numbers with a country code. A word that
occurs next to these spans far more often than in their wider context is a cue for that kind of PII,
regardless of language. Learned cues then serve as evidence for nearby uncertain spans.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import text_or_empty
from reelfit.llm.pii_candidates import (
    CUES,
    Cues,
    find_certain_spans,
    prefilter_texts,
    get_context_words,
)
from reelfit.operators.ranking import top_k_per_group

# Context sizes on each side of a span: the near window, then the background window beyond it.
_NEAR_WORDS = 2
_FAR_WORDS = 12
_CONTEXT_CHARS = 160


def learn_cues(
    docs: DataFrame,
    min_values: int = 10,
    min_lift: float = 12.0,
    max_per_kind: int = 200,
) -> Cues:
    """Return the built-in cues plus the most frequent cues per kind learned from all of ``docs``.

    A cue must be at least ``min_lift`` times as likely near a span as in the background window, and
    occur near at least ``min_values`` distinct values. Duplicate rows or one address repeated in a
    common footer therefore add no evidence, and neither do null or empty texts. Long texts are
    searched in full. Other columns are ignored.
    """
    schema = "words array<struct<kind string, word string, near boolean, value string>>"
    context_words = docs.select(
        map_slices(text_or_empty(), schema, lambda: _extract_context_words).alias(
            "found"
        )
    )
    counts = (
        context_words.selectExpr("inline(found.words)")
        .select("kind", "word", "near", F.xxhash64("value"))
        .distinct()
        .groupBy("kind", "word")
        .agg(F.expr("count_if(near) AS n_near"), F.expr("count_if(NOT near) AS n_far"))
    )
    meets_min_lift = F.col("n_near") * _FAR_WORDS >= min_lift * _NEAR_WORDS * (
        F.col("n_far") + 1
    )
    candidate_cues = counts.where(meets_min_lift & (F.col("n_near") >= min_values))
    top_cues = top_k_per_group(
        candidate_cues, ["kind"], [F.desc("n_near"), "word"], max_per_kind
    )
    learned_cues = sorted(top_cues.select("kind", "word").collect())
    return {
        kind: (
            *builtin_cues,
            *(
                word
                for cue_kind, word in learned_cues
                if cue_kind == kind and word not in builtin_cues
            ),
        )
        for kind, builtin_cues in CUES.items()
    }


def _extract_context_words(texts: pa.Array) -> dict:
    words_by_row = [[] for _ in range(len(texts))]
    for row_index, text in prefilter_texts(texts):
        words_by_row[row_index] = [
            (span.kind, word, distance < _NEAR_WORDS, text[span.start : span.end])
            for span in find_certain_spans(text)
            for words in get_context_words(text, span, _CONTEXT_CHARS)
            for distance, word in enumerate(words[: _NEAR_WORDS + _FAR_WORDS])
            if word.isalpha()
        ]
    return {"words": words_by_row}
