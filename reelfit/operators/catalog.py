"""Transformations for the movie catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.films import release_year
from reelfit.operators.lookup import Lookup, attach
from reelfit.runtime.scratch import materialize


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add the release year. Call before joining to ratings so each title is parsed only once."""
    return movies.withColumn("year", release_year())


def deduplicate_catalog(
    catalog: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``title`` and ``genres`` for each key, according to ``order_cols``."""
    latest = F.max_by(F.struct("title", "genres"), F.struct(*order_cols)).alias("last")
    return catalog.groupBy(*key_cols).agg(latest).select(*key_cols, "last.*")


def with_titles(rankings: DataFrame, titles: DataFrame) -> DataFrame:
    """Add a ``title`` column right after ``movie_id``; null for movies without a title."""
    catalog = Lookup.over(titles, "movie_id")
    if not catalog.is_small:
        # Top-N lists reference few movies, so filter the titles first to reduce data transfer.
        rankings = materialize(rankings)
        matched_titles = titles.join(rankings.select("movie_id").distinct(), "movie_id")
        catalog = Lookup.build(matched_titles, "movie_id")
    columns = rankings.columns
    columns.insert(columns.index("movie_id") + 1, "title")
    return attach(rankings, catalog).select(*columns)
