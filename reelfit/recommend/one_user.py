"""Catalog scoring and recommendations for a single user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import order_by_score_desc
from reelfit.models.additive import AdditiveModel
from reelfit.operators.ranking import top_k
from reelfit.recommend.shared_order import LIST_SIZE

# Default user ID for the single-user jobs.
CLIENT_ID = 31324


def score_catalog(model: AdditiveModel, history: DataFrame, user_id: int) -> DataFrame:
    """Return ``user_id, movie_id, score, prediction, seen`` for every movie in the model.

    The result is empty if the user is not in the model.
    """
    is_user = F.col("user_id") == user_id
    seen = (
        history.where(is_user).select("movie_id", F.lit(True).alias("seen")).distinct()
    )
    user = model.user_levels().rows.where(is_user).first()
    scored = (
        model.film_scores()
        .join(seen, "movie_id", "left")
        .select(
            F.lit(user_id).cast("long").alias("user_id"),
            "movie_id",
            "score",
            (F.col("score") + (user.level if user else None)).alias("prediction"),
            F.isnotnull("seen").alias("seen"),
        )
    )
    return scored.where("prediction IS NOT NULL")


def best_for_user(
    model: AdditiveModel, history: DataFrame, user_id: int, list_size: int = LIST_SIZE
) -> DataFrame:
    """Return ``user_id, rank, movie_id, prediction`` for the user's top unseen movies."""
    unseen = score_catalog(model, history, user_id).where("NOT seen")
    top_movies = top_k(unseen, order_by_score_desc("score"), list_size)
    return top_movies.select("user_id", "rank", "movie_id", "prediction")
