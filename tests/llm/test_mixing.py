import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelfit.llm.jobs import mix_sources
from reelfit.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from reelfit.llm.tables import read_table
from reelfit.runtime.session import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm import corpus

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(cyclic_weights(5, 2, 1))


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if rate * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_follows_recipe(plan_df, docs_df) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    rows = list(
        zip(corpus.collect_sorted(plan_df), corpus.collect_sorted(docs_df), strict=True)
    )
    for row, doc in rows:
        assert (
            row.size == len(corpus.split_words(doc.text))
            and row.taken == row.copies * row.size
        )
        sizes[doc.source] += row.size
        sampled_sizes[doc.source] += row.taken
        max_doc_sizes[doc.source] = max(max_doc_sizes[doc.source], row.size)
    targets = expected_targets(sizes)
    for row, doc in rows:
        assert row.source_size == sizes[doc.source]
        assert row.target == pytest.approx(targets[doc.source])
        assert 0 <= row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    counts = {"B": 2, "a": 3000, "": 150, "é": 400, "\uffff": 900, "😀": 160, None: 600}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(source, "w " * rng.randint(1, 60)) for source in sources]
    rows += [("a", text) for text in corpus.EDGE_CASE_TEXTS] + [
        ("void", None),
        ("a", "w " * 20_000),
    ]
    return create_small_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


def test_each_source_is_within_half_a_document_of_capped_target(docs):
    plan_df = plan_mix(docs, RECIPE)
    assert_follows_recipe(plan_df, docs)
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "hashpartitioning" not in get_physical_plan(plan_df)


def test_mix_matches_planned_copies_regardless_of_partitioning(docs, no_broadcasts):
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs, RECIPE).collect() if row.copies
    }
    mixed_df = mix_documents(docs.repartition(13), RECIPE)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_sampling_rates_are_weighted_by_preference(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'a b' AS text"
    )
    config = MixConfig(named_weights({"web": 1}), share=1.4)
    plan_df = plan_mix(docs_df, config, preference=F.col("doc_id") % 2)
    rates = dict(plan_df.groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect())
    assert rates == {0: pytest.approx(1.2, abs=0.015), 1: pytest.approx(1.6, abs=0.015)}
    assert sum(rates.values()) == pytest.approx(2.8)


def test_sample_matches_reference_sort_with_duplicates_at_cutoff(spark):
    rows = [
        (n, "web", "w " * (1 + n * 7 % 900))
        for n in range(400)
        for _ in range(2 + n % 3)
    ]
    plan_df = plan_mix(
        create_small_dataframe(spark, rows, SCHEMA),
        MixConfig(named_weights({"web": 1}), share=1.3),
    )
    plan_rows = plan_df.withColumn(
        "bits", F.xxhash64(F.xxhash64(F.lit(0), "doc_id"), "size")
    ).collect()
    total_size = sum(row.size for row in plan_rows)
    mean_preference = (
        sum(row.size**2 / (row.size + 500) for row in plan_rows) / total_size
    )

    def compute_pareto_rank(row) -> float:
        uniform = (row.bits % 2**64 // 2**12 + 0.5) / 2**52
        inclusion_prob = 0.3 * (1 + row.size / (row.size + 500) - mean_preference)
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    expected_counts = Counter()
    remaining_size = 0.3 * total_size
    for doc_id, group in groupby(
        sorted(plan_rows, key=compute_pareto_rank), key=lambda row: row.doc_id
    ):
        sizes = [row.size for row in group]
        if sum(sizes) / 2 > remaining_size:
            break
        expected_counts[doc_id], remaining_size = len(sizes), remaining_size - sum(
            sizes
        )
    assert (
        Counter(row.doc_id for row in plan_rows if row.copies == 2) == expected_counts
    )


def test_caps_unreachable_share_and_excludes_unweighted_sources(spark):
    rows = [(None, "wanted", "a b"), (None, "wanted", "a b"), (3, "other", "c")]
    docs_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "size", "target"
    )
    config = MixConfig(named_weights({"wanted": 1}), share=10)
    assert mix_documents(docs_df, config).collect() == [docs_df.first()] * 6
    assert corpus.conflicting_columns_preserved(plan_mix(docs_df, config))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    plan_df = plan_mix(create_small_dataframe(spark, rows, SCHEMA), RECIPE)
    assert plan_df.collect() == [(*row, 0, 0, 0.0, 0, 0) for row in rows]


def test_mix_sources_job_follows_config(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_follows_recipe(
        mix_sources(spark, data_dir), read_table(spark, data_dir, "documents")
    )
