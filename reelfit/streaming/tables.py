"""Streaming jobs that incrementally maintain the rating and movie effect tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_double
from reelfit.functions.ratings import RATING_KEY_COLUMNS, RATING_COLUMNS
from reelfit.models.additive import SHARED_PENALTY
from reelfit.operators.catalog import with_release_year
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.upserts import get_latest_ratings
from reelfit.sources.incremental import AppendTable, KeyedTable
from reelfit.sources.store import Store
from reelfit.sources.text import (
    get_valid_rows,
    assign_line_ids,
    get_quarantined_rows,
    screen_ratings,
)
from reelfit.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from reelfit.streaming.totals import compute_updated_totals

# Raw text lines are numbered within their batch, and each batch reserves this many ids.
_LINE_IDS_PER_BATCH = 1 << 40


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each rating line exactly once, into either the enriched or the quarantine table."""
    job = StreamJob(spark, "ingest_lines", data_dir, output_dir, pace)
    catalog = Lookup.over(with_release_year(job.inputs.table("movies")), "movie_id")
    ratings_table = AppendTable(job.store, "streamed_ratings")
    quarantine_table = AppendTable(job.store, "streamed_ratings_quarantine")

    def commit_batch(lines: DataFrame, version: int) -> None:
        if "line_id" not in lines.columns:
            lines = assign_line_ids(lines, after=(version - 1) * _LINE_IDS_PER_BATCH)
        ratings = get_valid_rows(lines).select("line_id", "file_name", *RATING_COLUMNS)
        ratings_table.append(attach(ratings, catalog), version)
        quarantine_table.append(
            get_quarantined_rows(lines, "line_id", "file_name"), version
        )

    job.run(screen_ratings(job.source("rating_lines")), commit_batch)
    return ratings_table.read()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating for each user and movie from the live feed.

    The event with the highest ``ts`` is kept, with ties broken by the highest ``event_id``. The
    maximum is unaffected by arrival order or duplicates, so this stream needs no deduplication.
    """
    job = StreamJob(spark, "latest_ratings", data_dir, output_dir, pace)
    ratings_table = KeyedTable(job.store, "latest_ratings", *RATING_KEY_COLUMNS)
    latest = get_latest_ratings(job.usable_events(), ["ts", "event_id", "rating"])
    job.run(
        latest.select(*RATING_KEY_COLUMNS, "event_id", "rating", "ts"),
        ratings_table.upsert,
    )
    return ratings_table.read()


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the global mean and each movie's regularized effect as ratings arrive.

    Every event changes the mean and therefore all effects, so the stream stores per-movie counts
    and sums, and :func:`read_live_movie_effects` computes the effects at read time.
    """
    job = StreamJob(spark, "movie_effects", data_dir, output_dir, pace)
    totals_table = _get_movie_totals_table(job.store)

    def commit_batch(events: DataFrame, version: int) -> None:
        increments = events.groupBy("movie_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("stars")
        )
        totals_table.upsert(compute_updated_totals(totals_table, increments), version)

    job.run(job.distinct_events().select("movie_id", "rating"), commit_batch)
    return read_live_movie_effects(job.store)


def read_live_movie_effects(store: Store, penalty: float = SHARED_PENALTY) -> DataFrame:
    """Return ``movie_id, n, mu, effect`` as of the latest batch of :func:`stream_movie_effects`."""
    totals = _get_movie_totals_table(store).read()
    mu = sql_double(totals.selectExpr("sum(stars) / sum(n)").first()[0])
    effect = f"(stars - n * {mu}) / (n + {sql_double(penalty)})"
    return totals.selectExpr("movie_id", "n", f"{mu} AS mu", f"{effect} AS effect")


def _get_movie_totals_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "live_movie_totals", "movie_id")
