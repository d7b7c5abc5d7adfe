"""Ranking metrics for evaluating recommendations against held-out likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_KEY_COLUMNS, is_liked
from reelfit.operators.lookup import Lookup, attach


def get_unseen_likes(held_out: DataFrame, history: DataFrame) -> Lookup:
    """Return the distinct user-movie pairs liked in ``held_out`` and absent from ``history``."""
    likes = Lookup.build(
        held_out.where(is_liked()).select(*RATING_KEY_COLUMNS).distinct(),
        *RATING_KEY_COLUMNS,
    )
    seen = attach(
        history.select(*RATING_KEY_COLUMNS), likes, how="left_semi"
    ).distinct()
    return Lookup.build(
        likes.rows.join(seen, list(RATING_KEY_COLUMNS), "left_anti"),
        *RATING_KEY_COLUMNS,
    )


def compute_ranking_metrics(
    recommendations: DataFrame, likes: Lookup, users: DataFrame, list_size: int
) -> DataFrame:
    """Return one row of hit rate, precision and recall over ``users``, which needs ``n_liked``."""
    hits = (
        attach(recommendations, likes, how="left_semi")
        .groupBy("user_id")
        .agg(F.count("*").alias("hits"))
    )
    return (
        users.join(hits, "user_id", "left")
        .fillna({"hits": 0})
        .selectExpr(
            "count(1) AS n_users",
            "coalesce(sum(hits), 0) AS n_hits",
            "avg(int(hits > 0)) AS hit_rate",
            f"avg(hits) / {list_size} AS precision_at_{list_size}",
            f"avg(hits / n_liked) AS recall_at_{list_size}",
        )
    )
