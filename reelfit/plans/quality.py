"""Jobs that check the ratings for data quality issues and skew before modeling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_COLUMNS, is_valid_rating
from reelfit.operators.components import component_sizes
from reelfit.operators.skew import coalesce_for_sketch
from reelfit.runtime.scratch import scratch_scope
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store

RATING_STEP = 0.5
HEAVY_HITTER_MIN_SHARE = 0.0015

# A frequent-items sketch of this size has a count error of at most 0.035% of the rows.
_MAX_TRACKED_KEYS = 10_000


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings with each data quality issue that would distort splits, joins or training."""
    inputs = InputTables(spark, data_dir)
    failure_conditions = {
        "null_rating": F.isnull("rating"),
        "null_ts": F.isnull("ts"),
        "off_scale": ~is_valid_rating(),
        "off_step": is_valid_rating() & (F.col("rating") % RATING_STEP != 0),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("all")).otherwise(0))

    # Each aggregation level counts one kind of duplicate and reduces the input to the next.
    by_row = (
        inputs.table("ratings").groupBy(*RATING_COLUMNS).agg(F.count("*").alias("all"))
    )
    by_pair = by_row.groupBy("user_id", "movie_id").agg(
        F.sum("all").alias("all"),
        (F.sum("all") - F.count("*")).alias("repeated_row"),
        (F.sum("all") - 1).alias("repeated_pair"),
        *(
            count_rows_where(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in by_pair.columns[2:]]
    by_movie = by_pair.groupBy("movie_id").agg(*sum_exprs)
    catalog = inputs.film_traits().select(
        "movie_id", F.isnull("year").alias("lacks_year")
    )
    totals = by_movie.join(catalog, "movie_id", "left").agg(
        *sum_exprs,
        count_rows_where(F.isnull("lacks_year")).alias("unlisted_movie"),
        count_rows_where(F.col("lacks_year")).alias("no_year"),
    )
    return totals.fillna(0).unpivot([], totals.columns, "check_name", "n_rows")


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movies missing from the catalog (``unlisted``) and ``unrated`` catalog movies."""
    inputs = InputTables(spark, data_dir)
    rating_counts = (
        inputs.table("ratings").groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    )
    catalog = inputs.titles().withColumn("listed", F.lit(True))
    mismatch_type = F.when(F.isnull("listed"), "unlisted").when(
        F.isnull("n_ratings"), "unrated"
    )
    return (
        rating_counts.join(catalog, "movie_id", "full")
        .select("movie_id", mismatch_type.alias("problem"), "n_ratings", "title")
        .where("problem IS NOT NULL")
        .fillna({"n_ratings": 0})
    )


@scratch_scope()
def rating_graph_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Effects are only comparable within a component.
    """
    components = component_sizes(InputTables(spark, data_dir).usable_ratings())
    return Store(spark, output_dir).write("rating_graph_components", components)


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy-hitter movie and user keys in a single pass using frequent-items sketches."""
    max_keys = int(1 / min_share) + 1
    max_items_tracked = max(_MAX_TRACKED_KEYS, 10 * max_keys)
    sketch_exprs = [
        f"approx_top_k({side}_id, {max_keys}, {max_items_tracked}) AS {side}_keys"
        for side in ("movie", "user")
    ]
    ratings = InputTables(spark, data_dir).usable_ratings()
    return (
        coalesce_for_sketch(ratings, ratings)
        .selectExpr("count(1) AS n", *sketch_exprs)
        .selectExpr(
            "n", "stack(2, 'movie', movie_keys, 'user', user_keys) AS (side, keys)"
        )
        .selectExpr("n", "side", "inline(keys) AS (key_id, approx_rows)")
        .where(F.col("approx_rows") >= min_share * F.col("n"))
        .drop("n")
    )
