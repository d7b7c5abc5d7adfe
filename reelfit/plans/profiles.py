"""Data profiling jobs that summarize ratings by movie, year, genre and user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.films import genre_labels
from reelfit.functions.numeric import order_by_score_desc, order_by_score_asc
from reelfit.functions.ratings import rating_day
from reelfit.models.additive import REGULARIZED, SHARED_PENALTY, Penalties, fit
from reelfit.operators.blocks import UserBlocks
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.profiles import (
    BINS_PER_STAR,
    effect_histogram,
    effect_summary,
    genre_means,
    mean_rating,
    year_means,
)
from reelfit.operators.ranking import top_k, with_position
from reelfit.operators.skew import coalesce_for_sketch
from reelfit.operators.tables import union_with_label
from reelfit.plans.sets import STANDARD_SPLITS, Splits
from reelfit.runtime.scratch import materialize, materialize_with_metrics, scratch_scope
from reelfit.runtime.session import session_settings
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store

# Minimum number of ratings for a user to count as established.
ESTABLISHED_USER_THRESHOLD = 50
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# A task falls back to sort-based aggregation above this many sketches (at most 16 KiB each).
_IN_MEMORY_SKETCH_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


@scratch_scope()
def movie_effect_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins_per_star: int = BINS_PER_STAR,
) -> DataFrame:
    """Compute a histogram of unregularized movie effects, with 0.1-star bins by default."""
    histogram = effect_histogram(
        _unregularized_movie_effects(spark, data_dir), bins_per_star
    )
    return Store(spark, output_dir).write("movie_effect_histogram", histogram)


@scratch_scope()
def movie_effect_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and standard deviation of the unregularized movie effects."""
    summary = effect_summary(_unregularized_movie_effects(spark, data_dir))
    return Store(spark, output_dir).write("movie_effect_summary", summary)


@scratch_scope()
def shrinkage_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Rank all movies with and without shrinkage to reveal ranks driven by small samples."""
    n = F.col("movie_n")
    effect = F.col("movie_effect")
    movie_effects = _unregularized_movie_effects(spark, data_dir).select(
        "movie_id",
        n.alias("n"),
        effect.alias("raw_effect"),
        (effect * n / (n + penalty)).alias("shrunk_effect"),
    )
    ranked = with_position(movie_effects, order_by_score_desc("raw_effect"), "raw_rank")
    ranked = with_position(ranked, order_by_score_desc("shrunk_effect"), "shrunk_rank")
    enriched = ranked.join(InputTables(spark, data_dir).titles(), "movie_id", "left")
    report = enriched.select("movie_id", "title", *ranked.columns[1:])
    return Store(spark, output_dir).write("shrinkage_ranking", report)


@scratch_scope()
def year_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute the mean dev set rating per release year and its deviation from the training mean."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    profile = year_means(
        datasets.dev, mean_rating(datasets.train), inputs.film_traits()
    )
    return Store(spark, output_dir).write("year_profile", profile)


@scratch_scope()
def movie_age_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ratings by movie age at rating time to show whether older movies rate higher."""
    inputs = InputTables(spark, data_dir)
    ratings = inputs.usable_ratings()
    by_movie_and_year = ratings.groupBy(
        "movie_id", F.year(rating_day()).alias("rated_in")
    ).agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    age = F.col("rated_in") - F.col("year").cast("long")
    by_age = (
        by_movie_and_year.join(inputs.film_traits(), "movie_id", "left")
        .groupBy(age.alias("age"))
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )
    global_mean_expr = "sum(mean_rating * n_ratings) / sum(n_ratings)"
    age_stats, metrics = materialize_with_metrics(by_age, mean=global_mean_expr)
    report = age_stats.withColumn("deviation", F.col("mean_rating") - metrics["mean"])
    return Store(spark, output_dir).write("movie_age_profile", report)


@scratch_scope()
def genre_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Rank all genre combinations in the dev set by mean rating."""
    means = _dev_genre_means(spark, data_dir, splits)
    ranked = with_position(means, order_by_score_desc("genre_mean", "genres"), "rank")
    report = ranked.select("genres", "rank", "genre_mean", "n_genre")
    return Store(spark, output_dir).write("genre_profile", report)


@scratch_scope()
def genre_extremes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Return the top and bottom ``k`` genre combinations in the dev set by mean rating."""
    means = materialize(_dev_genre_means(spark, data_dir, splits))
    extremes = union_with_label(
        "side",
        top=top_k(means, order_by_score_desc("genre_mean", "genres"), k),
        bottom=top_k(means, order_by_score_asc("genre_mean", "genres"), k),
    )
    report = extremes.select("side", "rank", *means.columns)
    return Store(spark, output_dir).write("genre_extremes", report)


@scratch_scope()
def genre_label_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rating, movie and user counts and the rating mean and stddev per genre label."""
    inputs = InputTables(spark, data_dir)
    ratings = inputs.usable_ratings()
    rated_movies = inputs.table("movies").join(
        ratings.groupBy("movie_id").count(), "movie_id"
    )
    movie_labels = rated_movies.select(
        "movie_id", genre_labels().alias("labels"), "count"
    )
    label_lookup = Lookup.build(
        movie_labels, "movie_id", n="coalesce(sum(count), 0)"
    ).select("labels")
    label = F.explode("labels").alias("label")
    movie_counts = (
        label_lookup.rows.select(label)
        .groupBy("label")
        .agg(F.count("*").alias("n_movies"))
    )
    blocks = UserBlocks(ratings.drop("ts"), label_lookup.measured["n"])
    exploded_ratings = blocks.joined(label_lookup).select("*", label)
    profile = (
        exploded_ratings.groupBy("label")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
        )
        .join(blocks.count_users(exploded_ratings, "label"), "label")
        .join(movie_counts, "label")
        .select("label", "n_ratings", "n_movies", "n_users", "mean_rating", "sd_rating")
    )
    return Store(spark, output_dir).write("genre_label_profile", profile)


def established_users(
    spark: SparkSession, data_dir: str, min_ratings: int = ESTABLISHED_USER_THRESHOLD
) -> DataFrame:
    """Return rating statistics for users with at least ``min_ratings`` valid ratings."""
    return (
        InputTables(spark, data_dir)
        .usable_ratings()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_ratings") >= min_ratings)
    )


@scratch_scope()
def approx_audience_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct user counts per genre combination, per release year and overall.

    The overall HyperLogLog sketch is the union of the per-year sketches, so it adds no per-row cost.
    """
    inputs = InputTables(spark, data_dir)
    ratings = inputs.usable_ratings()
    sketches = (
        coalesce_for_sketch(
            attach(ratings, Lookup.over(inputs.film_traits(), "movie_id")), ratings
        )
        .unpivot("user_id", ["year", "genres"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    with session_settings(spark, _IN_MEMORY_SKETCH_CONFIG):
        segments = materialize(sketches)
    overall = segments.where("dimension = 'year'").selectExpr(
        "'all'", "NULL", "coalesce(sum(n_ratings), 0)", "hll_union_agg(users)"
    )
    report = segments.union(overall).withColumn(
        "approx_users", F.hll_sketch_estimate("users")
    )
    return Store(spark, output_dir).write("audience_sizes", report.drop("users"))


@scratch_scope()
def approx_effect_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of the movie effects, user effects and residuals."""
    ratings = InputTables(spark, data_dir).usable_ratings()
    model = fit(ratings, REGULARIZED)
    values = union_with_label(
        "measure",
        movie_effect=model.effects["movie"].rows.selectExpr("movie_effect AS value"),
        user_effect=model.effects["user"].rows.selectExpr("user_effect AS value"),
        residual=model.errors(ratings).selectExpr("error AS value"),
    )
    estimates = F.percentile_approx("value", [percent / 100 for percent in PERCENTILES])
    percentile_map = F.map_from_arrays(
        F.lit(list(PERCENTILES)).cast("array<long>"), estimates
    )
    report = (
        coalesce_for_sketch(values, ratings)
        .groupBy("measure")
        .agg(percentile_map.alias("by_percent"))
        .select("measure", F.explode("by_percent").alias("percent", "estimate"))
    )
    return Store(spark, output_dir).write("effect_quantiles", report)


def _unregularized_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        fit(InputTables(spark, data_dir).usable_ratings(), Penalties(movie=0.0))
        .effects["movie"]
        .rows
    )


def _dev_genre_means(spark: SparkSession, data_dir: str, splits: Splits) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return genre_means(splits.holdout(inputs).dev, inputs.film_traits())
