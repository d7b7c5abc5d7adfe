"""Jobs that sample and split the ratings table and profile the resulting splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_COLUMNS, invalid_rating_reason
from reelfit.operators.catalog import with_release_year
from reelfit.operators.checks import require_known_ids
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import with_running_total
from reelfit.operators.sampling import (
    SampleSpec,
    compute_quartile_strata,
    stratified_draw,
)
from reelfit.operators.splits import VALIDATION_SAMPLE, Experiment, Holdout, Split
from reelfit.operators.tables import union_with_label
from reelfit.plans.sets import HOLDOUT, STANDARD_SPLITS, TRAIN_TEST, Splits
from reelfit.runtime.scratch import scratch_scope
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store


@scratch_scope()
def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draw: SampleSpec = VALIDATION_SAMPLE,
) -> DataFrame:
    """Take a deterministic, exact-size sample of valid ratings, stratified by rating quartile."""
    flagged = stratified_draw(InputTables(spark, data_dir).usable_ratings(), draw)
    tables = {
        "sample": flagged.where("drawn").select(*RATING_COLUMNS, "band"),
        "complement": flagged.where("NOT drawn").select(*RATING_COLUMNS, "band"),
    }
    return Store(spark, output_dir).write_together("stratified_sample", tables)[
        "sample"
    ]


@scratch_scope()
def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draw: SampleSpec = VALIDATION_SAMPLE,
) -> DataFrame:
    """Split the ratings into a development set and a final validation set (10% by default).

    Rows with invalid ratings are quarantined. All other rows are preserved.
    """
    inputs = InputTables(spark, data_dir)
    provenance = Splits(draw).origin(inputs, HOLDOUT)
    holdout = Holdout(inputs.usable_ratings(), draw)
    movie_lookup = Lookup.over(with_release_year(inputs.table("movies")), "movie_id")
    validated = inputs.table("ratings").withColumn("reason", invalid_rating_reason())
    published = Store(spark, output_dir).write_together(
        HOLDOUT,
        {
            "dev": attach(holdout.dev, movie_lookup, sort=True),
            "validation": attach(holdout.validation, movie_lookup, sort=True),
            "quarantine": validated.where("reason IS NOT NULL"),
        },
        check=lambda tables: require_known_ids(tables["validation"], tables["dev"]),
        origin=provenance,
    )
    return union_with_label(
        "split", dev=published["dev"], validation=published["validation"]
    )


@scratch_scope()
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Split the development set into a training set and a test set (20% by default)."""
    inputs = InputTables(spark, data_dir)
    provenance = splits.origin(inputs, TRAIN_TEST)
    if splits.stored_in:
        dev_split = Split(splits.holdout(inputs).dev, splits.test_draw)
        train = dev_split.undrawn
        test = dev_split.held_out
    else:
        split_data = splits.experiment(inputs)
        train, test = split_data.train, split_data.test
    movie_lookup = Lookup.over(with_release_year(inputs.table("movies")), "movie_id")
    published = Store(spark, output_dir).write_together(
        TRAIN_TEST,
        {
            "train": attach(train, movie_lookup, sort=True),
            "test": attach(test, movie_lookup, sort=True),
        },
        check=lambda tables: require_known_ids(tables["test"], tables["train"]),
        origin=provenance,
    )
    return union_with_label("split", **published)


@scratch_scope()
def cold_start_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report sampled ratings returned to dev or dropped because of an unknown user or movie."""
    split_data = Experiment(InputTables(spark, data_dir).usable_ratings())
    rejected = union_with_label(
        "fate", returned=split_data.returned, dropped=split_data.dropped
    )
    report = rejected.select(*RATING_COLUMNS, "fate", "missing")
    return Store(spark, output_dir).write("cold_start_rows", report)


@scratch_scope()
def split_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Report row, user and movie counts and rating statistics for each of the four splits."""
    split_data = splits.experiment(InputTables(spark, data_dir))

    def summarize(ratings: DataFrame) -> DataFrame:
        return ratings.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
        )

    split_stats = union_with_label(
        "split",
        dev=summarize(split_data.dev),
        validation=summarize(split_data.validation),
        train=summarize(split_data.train),
        test=summarize(split_data.test),
    )
    report = split_stats.select("split", *split_stats.drop("split").columns)
    return Store(spark, output_dir).write("split_balance", report)


@scratch_scope()
def rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each rating value's frequency and the quartile stratum it is sampled from."""
    ratings = InputTables(spark, data_dir).usable_ratings()
    strata = compute_quartile_strata(ratings)
    total = sum(strata.sizes)
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n"))
    report = with_running_total(counts, ["rating"], "n", "n_so_far").selectExpr(
        "rating",
        "n",
        f"n / {total} AS share",
        f"n_so_far / {total} AS cumulative_share",
        f"bigint({strata.sql}) AS band",
    )
    return Store(spark, output_dir).write("rating_distribution", report)
