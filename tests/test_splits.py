"""Stratified samples are exact and deterministic, and the resulting splits meet their invariants."""

import random
from collections import Counter
from pathlib import Path

import pytest

from reelfit.functions.ratings import rating_digest, digest_to_sample_key
from reelfit.operators.sampling import (
    SampleSpec,
    RatingCounts,
    compute_quartile_strata,
    stratified_draw,
    materialize_with_sample_keys,
)
from reelfit.operators.splits import VALIDATION_SAMPLE, Experiment, Holdout
from reelfit.plans.splitting import holdout_split, stratified_sample
from reelfit.runtime.scratch import materialize, scratch_scope, shared_folder
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import SCHEMAS
from reelfit.sources.store import Store
from tests import brute_force, sample_data
from tests.compare import get_physical_plan, tuples


def collect_sampled_rows(ratings_df, spec: SampleSpec) -> Counter:
    flagged_df = stratified_draw(ratings_df, spec)
    assert tuples(flagged_df.select(*ratings_df.columns)) == tuples(ratings_df)
    return tuples(flagged_df.where("drawn").select(*ratings_df.columns))


@pytest.mark.parametrize(
    ("ratings", "cuts", "sizes"),
    [
        ([], (), (0,)),
        ([3.0], (), (1,)),
        ([1.0, 5.0], (2.0, 3.0, 4.0), (1, 0, 0, 1)),
        ([1.0, 1.0, 1.0, 1.0, 2.0, 5.0], (1.75,), (4, 2)),
        ([1.0, 4.0, 4.0, 4.0, 4.0], (4.0,), (5, 0)),
        ([1.0, 2.0, 3.25, 4.0, 4.75], (2.0, 3.25, 4.0), (2, 1, 1, 1)),
    ],
)
def test_strata_boundaries_are_deduplicated_and_exclude_minimum(
    spark, ratings, cuts, sizes
):
    df = create_small_dataframe(
        spark, [(rating,) for rating in ratings], "rating double"
    )
    for strata in (
        compute_quartile_strata(df),
        compute_quartile_strata(*RatingCounts.while_storing(df)),
    ):
        assert (strata.cuts, strata.sizes) == (cuts, sizes)


def test_quota_is_not_inflated_by_floating_point_error():
    assert [SampleSpec(0.07, 0).quota(size) for size in (0, 1, 100, 101)] == [
        0,
        1,
        7,
        8,
    ]
    with pytest.raises(ValueError, match="fraction"):
        SampleSpec(1.5, 0)


@pytest.mark.parametrize("partitions", [1, 11])
def test_sample_of_continuous_ratings_matches_sort_based_reference(spark, partitions):
    rng = random.Random(2)
    rows = [
        (n % 50, n % 70, rng.uniform(0.5, 5), rng.choice([None, n]))
        for n in range(3000)
    ]
    ratings_df = create_small_dataframe(spark, rows, SCHEMAS["ratings"]).repartition(
        partitions
    )
    assert collect_sampled_rows(ratings_df, SampleSpec(0.3, 9)) == Counter(
        brute_force.stratified_draw(rows, "0.3", 9)
    )


@pytest.mark.parametrize("fraction", ["0.1", "0.5", "1"])
def test_sample_key_ties_are_broken_by_rating_and_source(spark, fraction):
    rows = [(1, 2, 0.5 + n % 9 / 2, n % 2, n % 5) for n in range(2000)]
    ratings_df = create_small_dataframe(
        spark, rows, SCHEMAS["ratings"] + ", archive_id long"
    )
    expected = brute_force.stratified_draw(rows, fraction, 1)
    assert collect_sampled_rows(ratings_df, SampleSpec(float(fraction), 1)) == Counter(
        expected
    )


def test_stratum_meets_quota_when_duplicates_leave_too_few_candidates(spark):
    rows = [(n % 50, n % 70, 0.5 + n % 10 / 2, n) for n in range(6000)] + [
        (1, 1, 3.0, 0)
    ] * 3000
    ratings_df = create_small_dataframe(spark, rows, SCHEMAS["ratings"])
    assert (
        ratings_df.where("ts = 0 AND user_id = 1")
        .select(digest_to_sample_key(rating_digest(1)))
        .first()[0]
        > 0.12
    )
    assert collect_sampled_rows(ratings_df, SampleSpec(0.1, 1)) == Counter(
        brute_force.stratified_draw(rows, "0.1", 1)
    )


def test_holdout_materializes_little_more_than_sampled_fraction(spark):
    ratings_df = materialize(
        spark.range(200_000).selectExpr(
            "hash(id) % 3000L AS user_id",
            "hash(id, 1) % 500L AS movie_id",
            "0.5D + id % 10 / 2 AS rating",
            "1500000000 + id * 97 AS ts",
        )
    )

    def measure_bytes_written(action) -> int:
        scratch_dir = Path(shared_folder(spark).path)
        existing = set(scratch_dir.rglob("*.parquet"))
        with scratch_scope():
            action()
            return sum(
                file.stat().st_size
                for file in set(scratch_dir.rglob("*.parquet")) - existing
            )

    baseline_bytes = measure_bytes_written(
        lambda: materialize(
            ratings_df.withColumn("ticket", digest_to_sample_key(rating_digest(1)))
        )
    )
    assert measure_bytes_written(lambda: Holdout(ratings_df)) < 0.25 * baseline_bytes
    assert (
        measure_bytes_written(
            lambda: materialize_with_sample_keys(ratings_df, VALIDATION_SAMPLE)
        )
        < 0.75 * baseline_bytes
    )
    assert "md5" not in get_physical_plan(
        stratified_draw(ratings_df, VALIDATION_SAMPLE).where("drawn")
    )


def test_splits_match_with_and_without_working_copy(odd_inputs):
    ratings_df = odd_inputs.usable_ratings()
    with_copy = Experiment(ratings_df)
    without_copy = Experiment(ratings_df, working_copy=False)
    for name in ("dev", "validation", "train", "test", "returned", "dropped"):
        assert tuples(getattr(without_copy, name)) == tuples(getattr(with_copy, name))


def test_splits_preserve_all_rows_except_dropped_cold_start_rows(
    odd_inputs, no_broadcasts
):
    ratings_df = odd_inputs.usable_ratings()
    splits = Experiment(ratings_df, SampleSpec(0.25, 3), SampleSpec(0.4, 3))
    dev, validation, train, test = map(
        tuples, (splits.dev, splits.validation, splits.train, splits.test)
    )
    dropped = tuples(splits.dropped.drop("missing"))
    assert dropped and not splits.returned.isEmpty()
    assert dev + validation == tuples(ratings_df)
    assert train + test + dropped == dev
    for held_out, training in ((validation, dev), (test, train)):
        for key_index in (0, 1):
            assert {row[key_index] for row in held_out} <= {
                row[key_index] for row in training
            }


def test_every_input_row_is_assigned_to_a_split_or_quarantined(
    spark, odd_dir, tmp_path
):
    split_df = holdout_split(spark, odd_dir, str(tmp_path))
    quarantine_df = Store(spark, str(tmp_path)).read("holdout", "quarantine")
    assert split_df.count() + quarantine_df.count() == len(
        sample_data.tables()["ratings"]
    )
    assert tuples(quarantine_df.select("reason")) == {
        ("no_rating",): 2,
        ("off_scale",): 10,
    }


def test_union_of_sample_and_complement_equals_valid_ratings(
    spark, odd_dir, odd_inputs, tmp_path
):
    sample_df = stratified_sample(spark, odd_dir, str(tmp_path))
    complement_df = Store(spark, str(tmp_path)).read("stratified_sample", "complement")
    assert tuples(sample_df.union(complement_df).drop("band")) == tuples(
        odd_inputs.usable_ratings()
    )
