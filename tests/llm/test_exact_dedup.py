from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelfit.llm.columns import nest_columns
from reelfit.llm.exact_dedup import (
    range_partition,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.compare import max_partition_fraction, get_physical_plan, tuples
from tests.llm import corpus

SHARED_PREFIX = "a long opening that many different texts share " * 5


def make_skewed_texts() -> list[str | None]:
    long_text = corpus.generate_text("long", 200_000)
    return [
        *corpus.EDGE_CASE_TEXTS * 2,
        *["Hot Text", "hot text"] * 400,
        *[None] * 300,
        *(f"{SHARED_PREFIX}{i % 450}" for i in range(900)),
        *(long_text + suffix for suffix in ("a", "A", "b")),
        *("É", "é", "x", "x\x00", "x "),
    ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force(spark, keep, choose):
    texts = make_skewed_texts()
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[corpus.lowercase_ascii(text)].append(doc_id)
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), corpus.sha256(content))
        for content, ids in groups.items()
        for doc_id in ids
    ]
    marked_df = mark_exact_duplicates(
        corpus.create_documents_df(spark, texts), keep, columns=["doc_id"]
    )
    assert corpus.collect_sorted(marked_df) == sorted(expected)


@pytest.mark.parametrize("text", ["'the same text'", f"concat('{SHARED_PREFIX}', id)"])
def test_range_partitions_are_balanced_for_skewed_texts(spark, text):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", f"{text} AS text")
    partitioned_df = range_partition(
        nest_columns(docs_df), F.col("row.text").cast("binary")
    )
    assert max_partition_fraction(partitioned_df) < 0.2
    assert "Python" not in get_physical_plan(partitioned_df)


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark, no_broadcasts):
    docs_df = corpus.create_documents_df(
        spark, ["a"] * 500 + ["A", "b", "b"], [7] * 500 + [None] * 3
    )
    assert tuples(drop_exact_duplicates(docs_df)) == {(7, "a"): 1, (None, "b"): 1}
    group_sizes_df = mark_exact_duplicates(docs_df).select("keep_id", "group_size")
    assert tuples(group_sizes_df) == {(7, 501): 501, (None, 2): 2}


def test_supports_custom_normalization(spark):
    docs_df = corpus.create_documents_df(spark, [" a", "a ", "A"])
    assert [
        row.doc_id
        for row in corpus.collect_sorted(
            drop_exact_duplicates(docs_df, normalize=F.trim)
        )
    ] == [0, 2]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, ["a", "A"]), "Kept", "run"
    )
    marked_df = mark_exact_duplicates(docs_df)
    assert corpus.conflicting_columns_preserved(marked_df)
    assert [row.kept for row in corpus.collect_sorted(marked_df)] == [True, False]
    assert drop_exact_duplicates(docs_df).collect() == docs_df.collect()[:1]
    assert mark_exact_duplicates(docs_df.limit(0)).collect() == []
