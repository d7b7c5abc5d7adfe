"""Batch serving of recommendation requests, each with its own list size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.models.additive import AdditiveModel
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.skew import explode_range
from reelfit.recommend.shared_order import LIST_SIZE, FilmOrder, as_served


class Requests:
    """A batch of requests with ``request_id``, ``user_id`` and ``list_size`` columns.

    ``users`` holds the maximum requested list size for each non-null user ID.
    """

    def __init__(self, df: DataFrame):
        self._rows = df.fillna({"list_size": LIST_SIZE})
        by_user = self._rows.where("user_id IS NOT NULL").groupBy("user_id")
        self.users = Lookup.build(
            by_user.agg(F.max("list_size").alias("list_size")), "user_id"
        )

    def answer(
        self, model: AdditiveModel, history: DataFrame, titles: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the recommendation ``lists`` and the ``unanswered`` requests with a ``reason``.

        Each user's longest list is computed once and reused for all their requests.
        """
        users = model.user_levels().rows.join(self.users.rows, "user_id")
        top_movies = FilmOrder(model.film_scores(), titles=titles).best_unseen(
            users, history
        )
        recommendations = Lookup.build(as_served(top_movies), "user_id", "rank")

        available_counts = recommendations.rows.groupBy("user_id").agg(
            F.count("*").alias("available")
        )
        known_users = (
            users.select("user_id")
            .join(available_counts, "user_id", "left")
            .fillna({"available": 0})
        )
        requests = attach(self._rows, Lookup.build(known_users, "user_id"))
        reason = (
            F.when(F.isnull("user_id"), "no_user")
            .when(F.isnull("available"), "unknown_user")
            .when(F.col("list_size") < 1, "no_films_wanted")
            .when(F.col("available") == 0, "nothing_unseen")
        )
        answered = requests.where(reason.isNull())
        unanswered = requests.where(reason.isNotNull())
        request_ranks = explode_range(
            answered, "1", "least(list_size, available)", "rank"
        )
        return {
            "lists": attach(
                request_ranks.select("request_id", "user_id", "rank"),
                recommendations,
                how="inner",
            ),
            "unanswered": unanswered.select(
                *self._rows.columns, reason.alias("reason")
            ),
        }
