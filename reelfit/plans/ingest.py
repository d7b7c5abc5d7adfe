"""Jobs that ingest raw text and zip files into typed tables and keep them up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_KEY_COLUMNS, RATING_COLUMNS
from reelfit.operators.catalog import deduplicate_catalog, with_release_year
from reelfit.operators.checks import require_unique
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.upserts import (
    mark_unchanged,
    get_rows_to_upsert,
    get_latest_ratings,
)
from reelfit.runtime.scratch import scratch_scope
from reelfit.sources.archives import unpack
from reelfit.sources.incremental import KeyedTable
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store
from reelfit.sources.text import (
    get_valid_rows,
    parse_movies,
    parse_ratings,
    get_quarantined_rows,
    validate_movie_lines,
    screen_ratings,
)


@scratch_scope()
def scan_archive_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the rating and catalog files in zip archives as numbered lines.

    Unreadable archives and missing members are reported in a ``problems`` table and do not fail
    the job.
    """
    lines, problems = unpack(InputTables(spark, data_dir).table("rating_archives"))
    tables = {"lines": lines, "problems": problems}
    return Store(spark, output_dir).write_together("archive_lines", tables)["lines"]


@scratch_scope()
def parse_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each rating line into a status and four typed fields, and quarantine invalid lines."""
    reason = F.nullif("status", F.lit("ok"))
    text_if_rejected = F.when(reason.isNotNull(), F.col("line"))
    lines = InputTables(spark, data_dir).parsed_lines(
        "rating_lines",
        lambda df: parse_ratings(df).withColumn("line", text_if_rejected),
    )
    tables = {
        "lines": lines.select("line_id", "status", *RATING_COLUMNS),
        "quarantine": get_quarantined_rows(
            lines.withColumn("reason", reason), "line_id", "file_name"
        ),
    }
    return Store(spark, output_dir).write_together("parsed_ratings", tables)["lines"]


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog line into ID, title and genres, preserving quotes and colons."""
    parsed = parse_movies(InputTables(spark, data_dir).table("movie_lines"))
    return parsed.select("line_id", "movie_id", "title", "genres")


@scratch_scope()
def ingest_text_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a batch of rating and catalog lines into one table with title, genres and year.

    Each rating line is written once, to either the output or the quarantine table. Each load
    fully overwrites the previous one, so reloading the same files is idempotent.
    """
    inputs = InputTables(spark, data_dir)
    rating_lines = inputs.parsed_lines("rating_lines", screen_ratings)
    movie_lines = validate_movie_lines(inputs.table("movie_lines"))
    catalog = Lookup.build(
        with_release_year(_get_latest_movies(movie_lines)), "movie_id"
    )
    tables = {
        "ratings": attach(
            get_valid_rows(rating_lines).select("line_id", *RATING_COLUMNS), catalog
        ),
        "rating_quarantine": get_quarantined_rows(rating_lines, "line_id", "file_name"),
        "movie_quarantine": get_quarantined_rows(movie_lines, "line_id"),
    }
    return Store(spark, output_dir).write_together("delivery", tables)["ratings"]


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add title, genres and release year to every rating, including invalid ones."""
    inputs = InputTables(spark, data_dir)
    catalog = Lookup.over(with_release_year(inputs.table("movies")), "movie_id")
    enriched = attach(inputs.table("ratings"), catalog)
    return Store(spark, output_dir).write("enriched_ratings", enriched)


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with the release year parsed from its title."""
    return with_release_year(InputTables(spark, data_dir).titles())


@scratch_scope()
def merge_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming movie lines into the stored catalog, which is initialized from ``movies``.

    ``action`` records whether each movie was inserted, updated or left unchanged.
    Merging the same batch again is a no-op.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    catalog = KeyedTable(store, "catalog", "movie_id")
    if not catalog.exists():
        catalog.upsert(mark_unchanged(inputs.table("movies")))

    lines = validate_movie_lines(inputs.table("movie_lines"))
    store.write("catalog_quarantine", get_quarantined_rows(lines, "line_id"))
    changes = get_rows_to_upsert(
        catalog.read(),
        _get_latest_movies(lines),
        catalog.key,
        lambda new, old: new != old,
    )
    catalog.upsert(changes, check=lambda merged: require_unique(merged, *catalog.key))
    return catalog.read()


@scratch_scope()
def merge_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating lines into a table holding the latest rating per user and movie.

    The table is initialized from the historical ratings. The latest timestamp wins, with ties
    broken by the higher rating, so late-arriving lines and duplicate or out-of-order loads do not
    affect the result.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    order_columns = ("ts", "rating")
    target = KeyedTable(store, "current_ratings", *RATING_KEY_COLUMNS)
    if not target.exists():
        ratings = inputs.usable_ratings()
        target.start(
            mark_unchanged(get_latest_ratings(ratings, order_columns)),
            at_most=ratings.count(),
        )

    lines = inputs.parsed_lines("rating_lines", screen_ratings)
    store.write(
        "current_ratings_quarantine",
        get_quarantined_rows(lines, "line_id", "file_name"),
    )
    incoming = get_latest_ratings(get_valid_rows(lines), order_columns)
    target.upsert(
        get_rows_to_upsert(
            target.read(), incoming, RATING_KEY_COLUMNS, lambda new, old: new > old
        )
    )
    return target.read().select(*RATING_COLUMNS, "action")


def _get_latest_movies(validated_lines: DataFrame) -> DataFrame:
    return deduplicate_catalog(
        get_valid_rows(validated_lines), ["movie_id"], ["line_id"]
    )
