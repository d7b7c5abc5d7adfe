"""A streaming job that refreshes a user's recommendations whenever they rate a movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_double
from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.models.additive import AdditiveModel
from reelfit.operators.lookup import Lookup, attach
from reelfit.plans.fitting import REGULARIZED_MODEL
from reelfit.recommend.shared_order import LIST_SIZE, FullOrder
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, scratch_scope
from reelfit.sources.incremental import KeyedTable
from reelfit.sources.store import Store
from reelfit.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from reelfit.streaming.totals import compute_updated_totals


@scratch_scope()
def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Refresh user effects and recommendations as ratings arrive, including for new users.

    The global mean and movie effects come from the stored model and stay fixed.
    """
    job = StreamJob(spark, "refresh_recommendations", data_dir, output_dir, pace)
    model = job.model(REGULARIZED_MODEL)
    refresher = ListRefresher(job.store, model, job.inputs.usable_ratings(), list_size)
    job.run(
        job.distinct_events().select(*RATING_KEY_COLUMNS, "rating"), refresher.commit
    )
    return live_recommendations(job.store)


def live_recommendations(store: Store) -> DataFrame:
    """Return ``user_id, rank, movie_id, prediction`` as of the stream's latest batch."""
    return _get_user_table(store).read().selectExpr("user_id", "inline(films)")


class ListRefresher:
    """Maintains two per-user tables: residual totals with recommendations, and seen movies.

    Both are bootstrapped once from the historical ratings. After that, each batch reads only the
    buckets containing its users, without rescanning historical ratings or earlier events.
    """

    def __init__(
        self, store: Store, model: AdditiveModel, ratings: DataFrame, list_size: int
    ):
        self._model = model
        self._penalty = sql_double(model.stages[-1].penalty)
        self._list_size = list_size
        self._order = FullOrder(model.film_scores())
        self._seen = KeyedTable(store, "live_history", "user_id", "block")
        self._users = _get_user_table(store)
        if not self._seen.exists():
            self._seen.upsert(
                self._order.seen_blocks(ratings.select(*RATING_KEY_COLUMNS)), 0
            )
        if not self._users.exists():
            self._users.upsert(self._fitted_sums(), 0)

    def commit(self, events: DataFrame, version: int) -> None:
        """Upsert a batch. Marking movies seen is idempotent, so failing between upserts is safe."""
        seen, totals = run_in_parallel(
            events.sparkSession,
            lambda: self._mark_seen(events, version),
            lambda: materialize(
                compute_updated_totals(self._users, self._sums_by_user(events))
            ),
        )
        users = totals.selectExpr(
            "user_id",
            f"{sql_double(self._model.mean)} + residual / (n + {self._penalty}) AS level",
            f"{self._list_size} AS list_size",
        )
        movie_struct = F.struct(
            "rank", "movie_id", F.expr("level + score AS prediction")
        )
        ranked_movies = F.sort_array(F.collect_list(movie_struct)).alias("films")
        recommendations = (
            self._order.best_unseen(users, seen).groupBy("user_id").agg(ranked_movies)
        )
        self._users.upsert(totals.join(recommendations, "user_id", "left"), version)

    def _fitted_sums(self) -> DataFrame:
        """Derive each user's historical totals from the model, with null recommendations."""
        return self._model.effects["user"].rows.selectExpr(
            "user_id",
            "user_n AS n",
            f"user_effect * (user_n + {self._penalty}) AS residual",
            "CAST(NULL AS array<struct<rank long, movie_id long, prediction double>>) AS films",
        )

    def _sums_by_user(self, events: DataFrame) -> DataFrame:
        residual = (
            f"rating - {sql_double(self._model.mean)} - coalesce(movie_effect, 0)"
        )
        movie_effects = self._model.effects["movie"].select("movie_effect")
        by_user = attach(events, movie_effects).groupBy("user_id")
        return by_user.agg(
            F.count("*").alias("n"), F.expr(f"sum({residual}) AS residual")
        )

    def _mark_seen(self, events: DataFrame, version: int) -> DataFrame:
        """Upsert the affected seen-movie blocks and return all blocks for the batch's users."""
        users = Lookup.build(events.select("user_id").distinct(), "user_id")
        added = self._order.seen_blocks(events).withColumnRenamed("seen", "added")
        merged_seen = F.expr("coalesce(array_union(seen, added), seen, added)")
        joined = self._seen.read(only=users).join(added, list(self._seen.key), "full")
        blocks = materialize(joined.withColumn("seen", merged_seen))
        self._seen.upsert(blocks.where("added IS NOT NULL").drop("added"), version)
        return blocks.drop("added")


def _get_user_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "live_recommendations", "user_id")
