import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm.jobs import apply_quality_rules
from reelfit.llm.quality_rules import drop_low_quality, evaluate_quality_rules
from reelfit.llm.suffix_array import build_suffix_array
from reelfit.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import generate_text


def count_words_in_repeated_ngrams(words: list[str], ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len(
        {start + offset for start in repeat_starts for offset in range(ngram_size)}
    )


def reference_quality_metrics(text: str | None) -> dict:
    words, longest_repeat = corpus.split_words(text), 0
    for step in (1 << bit for bit in range(len(words).bit_length(), -1, -1)):
        starts = range(len(words) - (longest_repeat + step) + 1)
        if len(
            {
                hash(tuple(words[start : start + longest_repeat + step]))
                for start in starts
            }
        ) < len(starts):
            longest_repeat += step
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    n_repeat = count_words_in_repeated_ngrams(words, 8)
    n_covered = count_words_in_repeated_ngrams(words, 5)
    base_failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat,
        "n_covered_words": n_covered,
        "longest_repeat": longest_repeat,
        "base_failed": base_failed,
        "kept": not base_failed
        and 100 * n_covered <= 40 * len(words)
        and longest_repeat <= 200,
    }


def assert_metrics_match(metrics_df, texts) -> None:
    for row, text in zip(corpus.collect_sorted(metrics_df), texts, strict=True):
        expected = reference_quality_metrics(text)
        assert {name: row[name] for name in expected} == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_matches_naive_sort(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, int))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    alphabets = ["a", "ab", "abc#", "abcdeé*"]
    random_texts = [
        " ".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(0, 200, 7)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 50),
        generate_text(1, 50),
        "a" * 1_500_000,
    ]
    assert_metrics_match(
        evaluate_quality_rules(corpus.create_documents_df(spark, texts).coalesce(2)),
        texts,
    )


def test_each_rule_rejects_just_past_threshold(spark):
    def generate_text_with_repeat(n_repeated: int, n_words: int) -> str:
        repeated_span = generate_text("twice", n_repeated)
        return f"{repeated_span} {generate_text('between', n_words - 2 * n_repeated)} {repeated_span}"

    expected_kept = {
        generate_text(0, 20): True,
        generate_text(0, 19): False,
        generate_text_with_repeat(15, 100): True,
        generate_text_with_repeat(15, 99): False,
        generate_text_with_repeat(6, 30): True,
        generate_text_with_repeat(6, 29): False,
        generate_text_with_repeat(200, 5000): True,
        generate_text_with_repeat(201, 300_000): False,
        "again " * 300_000: False,
    }
    result_df = evaluate_quality_rules(
        corpus.create_documents_df(spark, list(expected_kept))
    ).select("doc_id", "kept")
    assert [row.kept for row in corpus.collect_sorted(result_df)] == list(
        expected_kept.values()
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    texts = [generate_text(1, 30), generate_text(1, 30), None]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts, [None] * 3), "kept"
    )
    assert [row.kept for row in evaluate_quality_rules(docs_df).collect()] == [
        True,
        True,
        False,
    ]
    assert corpus.conflicting_columns_preserved(evaluate_quality_rules(docs_df))
    assert drop_low_quality(docs_df).collect() == docs_df.collect()[:2]
    assert evaluate_quality_rules(docs_df.limit(0)).collect() == []


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        doc.text
        for doc in corpus.collect_sorted(read_table(spark, data_dir, "documents"))
    ]
    assert_metrics_match(apply_quality_rules(spark, data_dir), texts)
