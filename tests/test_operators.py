"""Join, ranking and selection operators are exact and keep partitions balanced under data skew."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelfit.operators.components import component_sizes
from reelfit.operators.lookup import (
    BROADCAST_CONFIG_KEY,
    Lookup,
    attach,
    apply_bloom_filter,
)
from reelfit.operators.order_statistics import Population, select_ranks
from reelfit.operators.ranking import (
    top_k,
    top_k_per_group,
    with_position,
    with_running_total,
)
from reelfit.operators.skew import (
    HotKeys,
    cluster_by,
    explode_range,
    coalesce_for_sketch,
    with_row_number,
)
from reelfit.plans.quality import rating_graph_components
from reelfit.runtime.session import session_settings, create_small_dataframe
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    tuples,
)


@pytest.fixture
def skewed(spark):
    """A DataFrame in which half of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(0, 120_000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.range(500).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(renamed_df, F.expr("key <=> other"), how).drop("other")
    joined_df = attach(skewed, Lookup.build(lookup_df, "key"), how=how)
    assert re.search(r"ShuffledHashJoin .*_salt", get_physical_plan(joined_df))
    assert_same_rows(joined_df, expected_df)


def test_hot_keys_are_distributed_across_partitions(spark, skewed, no_broadcasts):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_fraction(attach(skewed, Lookup.build(lookup_df, "key"))) < 0.25
    assert max_partition_fraction(cluster_by(skewed, "key")) < 0.25


def test_duplicate_rows_in_one_input_split_are_redistributed(spark, no_broadcasts):
    skewed_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "if(id < 60000, 7, id) AS key", "1 AS other"
    )
    lookup = Lookup.build(
        spark.range(1000).selectExpr("id AS key", "id AS value"), "key"
    )
    assert max_partition_fraction(attach(skewed_df, lookup)) < 0.2
    assert max_partition_fraction(cluster_by(skewed_df, "key")) < 0.2


def test_hundreds_of_hot_keys_are_all_salted(spark, no_broadcasts):
    df = spark.range(600_000).selectExpr("id % 300 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        counts = Lookup.build(df.groupBy("key").count().coalesce(1), "key").counting(
            "count"
        )
        assert len(counts.hot_keys) == 300
        assert max_partition_fraction(df.repartition("key")) > 3.9 / 300
        assert max_partition_fraction(attach(df, counts)) < 2 / 300


def test_row_numbering_skips_sort_only_for_deterministic_input_order(spark, skewed):
    assert "Sort [xxhash64" not in get_physical_plan(
        with_row_number(skewed.where("key > 1"), "n")
    )
    for shuffled_df in (
        skewed.repartition(3),
        skewed.distinct(),
        skewed.join(skewed, "key"),
    ):
        assert "Sort [xxhash64" in get_physical_plan(
            with_row_number(shuffled_df, "n").repartition("n")
        )
    assert not HotKeys.sampled(spark.range(100_000), ["id"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_duplicate_rows_in_one_shuffle_partition_are_redistributed(
    spark, no_broadcasts, how
):
    df = spark.range(90_000).selectExpr(
        *(
            f"if(id % 3 = 0, 7, id % {n}) AS {name}"
            for name, n in (("a", 997), ("b", 991))
        ),
        "if(id % 3 = 0, 4.5, id / 7) AS stars",
    )
    skewed_df = df.repartition("a", "b")
    a_df, b_df = (
        spark.range(1000).selectExpr(f"id AS {key}", f"id AS of_{key}") for key in "ab"
    )
    joined_df = attach(
        skewed_df, Lookup.build(a_df, "a"), Lookup.build(b_df, "b"), how=how
    )
    assert max_partition_fraction(skewed_df) > 1 / 3
    assert (
        max_partition_fraction(joined_df) < 0.2
        and max_partition_fraction(cluster_by(skewed_df, "a")) < 0.2
    )
    assert get_physical_plan(joined_df).count("Sort [xxhash64") == 1
    expected_df = df.join(a_df, "a", how).join(b_df, "b", how)
    assert_same_rows(joined_df, expected_df.select(joined_df.columns))


def test_row_numbers_are_stable_when_retry_reorders_input(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 1, NULL) AS `a.b`",
        "if(id % 2 = 0, NULL, 1) AS c",
        "map('k', id % 3) AS settings",
        "array(id % 5 / 10) AS factors",
        "id % 7 / 10 AS total",
    )

    def run_attempt(seed: int) -> Counter:
        # A recomputed floating-point sum can also differ in its least significant bits.
        reordered_df = df.repartition(1).sortWithinPartitions(F.hash("id", F.lit(seed)))
        noisy_df = reordered_df.withColumn(
            "total", F.col("total") + F.rand(seed) * 1e-15
        ).drop("id")
        numbered_df = with_row_number(noisy_df, "n").withColumn(
            "total", F.round("total", 9)
        )
        return Counter(map(str, numbered_df.collect()))

    assert run_attempt(1) == run_attempt(2) and len(run_attempt(1)) == 3000


def test_join_without_hot_keys_skips_sort(spark, no_broadcasts):
    df = spark.range(50_000).selectExpr("id AS key").repartition(3)
    lookup = Lookup.build(spark.range(1000).selectExpr("id AS key"), "key")
    assert "Sort" not in get_physical_plan(attach(df, lookup))


def test_sketch_partitions_scale_with_input_regardless_of_core_count(spark):
    scans = [spark.range(0, 10**6, 1, n_splits) for n_splits in (3, 400, 10_000)]
    assert [
        coalesce_for_sketch(scan, scan).rdd.getNumPartitions() for scan in scans
    ] == [3, 160, 800]


def test_salted_join_matches_int_and_long_keys(spark, skewed, no_broadcasts):
    lookup = Lookup.build(spark.range(1000).selectExpr("int(id) AS key"), "key")
    assert attach(skewed, lookup, how="inner").count() == skewed.dropna().count()


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    facts_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    lookup = Lookup.build(facts_df.where("key % 10 = 0 OR key IS NULL"), "key")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "50000"}):
        filtered_df = apply_bloom_filter(facts_df, lookup)
        assert (
            attach(filtered_df, lookup, how="inner").count()
            == 10_000
            < filtered_df.count()
            < 13_000
        )
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "1000"}):
        assert apply_bloom_filter(facts_df, lookup) is facts_df


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    long_text_df = spark.range(100).selectExpr("id AS key", "repeat('x', 5000) AS text")
    lookup = Lookup.build(long_text_df, "key")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "100000"}):
        assert "ShuffledHashJoin" in get_physical_plan(attach(skewed, lookup))
        assert "Shuffled" not in get_physical_plan(
            attach(skewed, lookup.select(), how="inner")
        )
    assert lookup.is_small
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert not lookup.is_small and lookup.select().is_small


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges = [
        ("long", -5, 100_000),
        ("single", 3, 3),
        ("empty", 4, 3),
        ("unknown", 1, None),
    ]
    df = explode_range(
        create_small_dataframe(spark, ranges, "name string, a long, b long"),
        "a",
        "b",
        "n",
    )
    expected = [*(("long", n) for n in range(-5, 100_001)), ("single", 3)]
    assert tuples(df.select("name", "n")) == Counter(expected)
    assert max_partition_fraction(df) < 0.25


def test_positions_and_running_totals_span_partitions(spark, no_broadcasts):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value", "id % 4 AS weight")
    sorted_rows = sorted(tuples(df), reverse=True)
    positions = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    totals = [
        (*row, total)
        for row, total in zip(sorted_rows, accumulate(w for _, w in sorted_rows))
    ]
    order_by = [F.desc("value")]
    ranked_df = with_position(df, order_by)
    assert tuples(ranked_df) == Counter(positions)
    assert max_partition_fraction(ranked_df) < 0.3
    assert tuples(top_k(df, order_by, 3)) == Counter(positions[:3])
    assert tuples(with_running_total(df, order_by, "weight", "total")) == Counter(
        totals
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(0, 4000, 1, 4).selectExpr("int(id % 100 = 0) AS side", "id")
    groups = {0: [n for n in range(4000) if n % 100], 1: range(0, 4000, 100)}
    expected = [
        (key, n, rank)
        for key, ids in groups.items()
        for rank, n in enumerate(ids[:k], 1)
    ]
    top_df = top_k_per_group(df, ["side"], ["id"], k)
    assert re.search(
        r"WindowGroupLimit .*Partial|hashpartitioning.*_task", get_physical_plan(top_df)
    )
    assert tuples(top_df) == Counter(expected)


def test_select_ranks_is_exact_with_incorrect_initial_bounds(spark):
    rng = random.Random(1)
    values = [rng.random() ** 8 for _ in range(600)] + [0.25] * 300
    df = create_small_dataframe(
        spark, [(n % 2, value) for n, value in enumerate(values)], "g int, v double"
    )
    populations = [
        Population("g = 0", 0, 1),
        Population("g = 1", 5, 6),
        Population("g = 2", 0, 1),
    ]
    selections = select_ranks(
        df,
        "v",
        populations,
        lambda size: [1, 2, size // 3, size - 90, size],
        n_cells=16,
    )
    assert selections[2] == (0, {})
    for group, (size, stats_by_rank) in enumerate(selections[:2]):
        sorted_values = sorted(values[group::2])
        assert size == len(sorted_values) and len(stats_by_rank) == 5
        for rank, actual in stats_by_rank.items():
            value = sorted_values[rank - 1]
            assert actual == (
                value,
                sorted_values.index(value),
                sorted_values.count(value),
            )


def test_connected_components_of_long_chain_star_and_duplicate_edges(spark):
    chain = [(i, i + offset) for i in range(300) for offset in (0, 1)]
    star = [(user_id, 5000) for user_id in range(1000, 1400)]
    edges = chain + star + [(5000, 1000)] * 3 + [(-1, -2), (-3, -2)]
    components_df = component_sizes(
        create_small_dataframe(spark, edges, "user_id long, movie_id long")
    )
    assert tuples(components_df) == Counter(
        brute_force.find_connected_components(edges)
    )


def test_rating_graph_components_match_brute_force(spark, odd_dir, odd_inputs):
    edges = list(
        tuples(odd_inputs.usable_ratings().select("user_id", "movie_id")).elements()
    )
    assert tuples(rating_graph_components(spark, odd_dir)) == Counter(
        brute_force.find_connected_components(edges)
    )
