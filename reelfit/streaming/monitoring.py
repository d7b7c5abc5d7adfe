"""Streaming jobs that monitor the rating feed and the stored models' prediction error.

Each micro-batch is joined and aggregated as a regular batch job, where skewed movie or user keys
can be salted, and then merged into the stored metrics. Late events update earlier aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.ratings import rating_day, utc_date
from reelfit.operators.lookup import Lookup, attach
from reelfit.plans.fitting import FULL_MODEL, REGULARIZED_MODEL
from reelfit.sources.incremental import AppendTable, KeyedTable
from reelfit.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from reelfit.streaming.totals import compute_updated_totals

WINDOW_DAYS = 7


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming rating with the stored final model and record its error."""
    job = StreamJob(spark, "score_feed", data_dir, output_dir, pace)
    model = job.model(FULL_MODEL)
    scored_table = AppendTable(job.store, "scored_events")
    columns = ("event_id", "user_id", "movie_id", "rating")

    def commit_batch(events: DataFrame, version: int) -> None:
        scored_table.append(
            model.errors(events).select(*columns, "prediction", "error"), version
        )

    job.run(job.distinct_events().select(*columns), commit_batch)
    return scored_table.read()


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the error and coverage of the stored movie and user model by rating day."""
    job = StreamJob(spark, "daily_rmse", data_dir, output_dir, pace)
    model = job.model(REGULARIZED_MODEL)
    daily_table = KeyedTable(job.store, "daily_errors", "rating_day")

    def commit_batch(events: DataFrame, version: int) -> None:
        increments = (
            model.errors(events)
            .groupBy("rating_day")
            .agg(
                F.count("*").alias("n_events"),
                F.count("error").alias("n_scored"),
                F.sum("error").alias("error_sum"),
                F.expr("sum(error * error) AS square_sum"),
            )
        )
        metrics = compute_updated_totals(daily_table, increments).selectExpr(
            "*",
            "error_sum / n_scored AS mean_error",
            "sqrt(square_sum / n_scored) AS rmse",
        )
        daily_table.upsert(metrics, version)

    day = rating_day().alias("rating_day")
    job.run(
        job.distinct_events().select(day, "user_id", "movie_id", "rating"), commit_batch
    )
    return daily_table.read().drop("error_sum", "square_sum")


def stream_weekly_genre_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the rating count and mean per genre combination over sliding seven-day windows.

    A window starts at every UTC midnight. Events are pre-aggregated by the day they were received,
    so only the daily totals are exploded into their seven windows.
    """
    job = StreamJob(spark, "weekly_genre_profile", data_dir, output_dir, pace)
    genres = Lookup.over(
        job.inputs.table("movies").select("movie_id", "genres"), "movie_id"
    )
    weekly_table = KeyedTable(job.store, "weekly_genres", "window_start", "genres")
    window_starts = F.explode(
        F.array(*(F.date_sub("day", offset) for offset in range(WINDOW_DAYS)))
    )

    def commit_batch(events: DataFrame, version: int) -> None:
        increments = (
            attach(events, genres)
            .groupBy("day", "genres")
            .agg(F.count("*").alias("n_genre"), F.sum("rating").alias("stars"))
            .withColumn("window_start", window_starts)
            .groupBy(*weekly_table.key)
            .agg(F.sum("n_genre").alias("n_genre"), F.sum("stars").alias("stars"))
        )
        totals = compute_updated_totals(weekly_table, increments)
        weekly_table.upsert(
            totals.selectExpr("*", "stars / n_genre AS genre_mean"), version
        )

    day = utc_date(F.unix_seconds("received_at")).alias("day")
    job.run(job.distinct_events().select(day, "movie_id", "rating"), commit_batch)
    return weekly_table.read().drop("stars")
