"""Summary statistics for profiling the effects in a rating log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_STAR = 10

# An effect within this tolerance above a bin edge is treated as equal to the edge.
_EDGE_TOLERANCE = 1e-9


def effect_histogram(
    movie_effects: DataFrame, bins_per_star: int = BINS_PER_STAR
) -> DataFrame:
    """Count movies per ``movie_effect`` bin. Bins are centred on zero and closed on the right."""
    bin_index = F.ceil((F.col("movie_effect") - _EDGE_TOLERANCE) * bins_per_star - 0.5)
    return (
        movie_effects.groupBy(bin_index.alias("bin"))
        .count()
        .select(
            "bin",
            ((F.col("bin") - 0.5) / bins_per_star).alias("lower_edge"),
            ((F.col("bin") + 0.5) / bins_per_star).alias("upper_edge"),
            F.col("count").alias("n_movies"),
        )
    )


def effect_summary(movie_effects: DataFrame) -> DataFrame:
    """Compute the unweighted mean and sample standard deviation of ``movie_effect``."""
    return movie_effects.agg(
        F.count("*").alias("n_movies"),
        F.avg("movie_effect").alias("mean_effect"),
        F.stddev_samp("movie_effect").alias("sd_effect"),
    )


def year_means(
    ratings: DataFrame, baseline: float | None, movie_features: DataFrame | None = None
) -> DataFrame:
    """Compute the mean rating per release year and its residual from ``baseline``."""
    return _feature_means(ratings, "year", movie_features).select(
        "year",
        F.col("mean").alias("year_mean"),
        (F.col("mean") - baseline).alias("res_error"),
    )


def genre_means(
    ratings: DataFrame, movie_features: DataFrame | None = None
) -> DataFrame:
    """Compute the mean rating and rating count for each unsplit ``genres`` string."""
    means_df = _feature_means(ratings, "genres", movie_features)
    return means_df.selectExpr("genres", "mean AS genre_mean", "n AS n_genre")


def mean_rating(ratings: DataFrame) -> float | None:
    return ratings.agg(F.avg("rating")).first()[0]


def _feature_means(
    ratings: DataFrame, feature_col: str, movie_features: DataFrame | None
) -> DataFrame:
    """Average ratings by a feature, joining ``movie_features`` to per-movie totals if given."""
    totals_df = ratings.groupBy(
        feature_col if movie_features is None else "movie_id"
    ).agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    if movie_features is not None:
        totals_df = totals_df.join(movie_features, "movie_id", "left")
    return totals_df.groupBy(feature_col).agg(
        F.expr("sum(n) AS n"), F.expr("sum(stars) / sum(n) AS mean")
    )
