"""Jobs that generate and evaluate recommendations of unseen movies using the additive models.

The experiment jobs fit the movie and user effects model on the training set, and treat a movie as
seen if the user rated it anywhere in the dev set. The serving jobs use all valid ratings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.films import genre_labels
from reelfit.functions.numeric import order_by_score_desc, sql_double
from reelfit.functions.ratings import RATING_KEY_COLUMNS
from reelfit.models.additive import (
    FULL,
    REGULARIZED,
    SHARED_PENALTY,
    AdditiveModel,
    Penalties,
    fit,
)
from reelfit.operators.catalog import with_titles
from reelfit.operators.lookup import Lookup, attach
from reelfit.operators.ranking import top_k_per_group, with_position
from reelfit.operators.tables import union_with_label
from reelfit.plans.sets import STANDARD_SPLITS, Splits
from reelfit.recommend.genre_tastes import recommend_by_genre_affinity
from reelfit.recommend.hit_rates import compute_ranking_metrics, get_unseen_likes
from reelfit.recommend.one_user import CLIENT_ID, best_for_user, score_catalog
from reelfit.recommend.requests import Requests
from reelfit.recommend.shared_order import LIST_SIZE, FilmOrder, recommend
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, materialize_with_metrics, scratch_scope
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store

_MOVIE_STAGE = Penalties(movie=SHARED_PENALTY)


@scratch_scope()
def recommend_for_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = CLIENT_ID,
    list_size: int = LIST_SIZE,
    penalty: float = SHARED_PENALTY,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Recommend the top unseen movies, with titles, for a single user."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    top_movies = best_for_user(
        _fit_model_for_user(datasets.train, user_id, penalty),
        datasets.dev,
        user_id,
        list_size,
    )
    enriched = with_titles(top_movies, inputs.titles())
    return Store(spark, output_dir).write("user_recommendations", enriched)


@scratch_scope()
def rank_catalog_for_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = CLIENT_ID,
    penalty: float = SHARED_PENALTY,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Predict a single user's rating for every movie and rank the unseen ones."""
    datasets = splits.experiment(InputTables(spark, data_dir))
    scored = score_catalog(
        _fit_model_for_user(datasets.train, user_id, penalty), datasets.dev, user_id
    )
    ranked = with_position(scored, ["seen", *order_by_score_desc("score")]).selectExpr(
        "movie_id", "prediction", "seen", "if(seen, NULL, position) AS rank"
    )
    return Store(spark, output_dir).write("user_master_list", ranked)


@scratch_scope()
def recommend_for_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_size: int = LIST_SIZE,
    penalty: float = SHARED_PENALTY,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Recommend the top unseen movies for every user. A rerun overwrites the output."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    model = fit(datasets.train, Penalties(penalty, penalty))
    recommendations = recommend(model, datasets.dev, inputs.titles(), list_size)
    return Store(spark, output_dir).write("recommendations", recommendations)


@scratch_scope()
def recommend_with_full_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_size: int = LIST_SIZE,
    penalties: Penalties = FULL,
) -> DataFrame:
    """Recommend unseen movies for every user using the full model, with year and genre effects."""
    inputs = InputTables(spark, data_dir)
    ratings = inputs.usable_ratings()
    model = fit(ratings, penalties, inputs.film_traits())
    recommendations = recommend(model, ratings, inputs.titles(), list_size)
    return Store(spark, output_dir).write("full_model_recommendations", recommendations)


@scratch_scope()
def recommend_for_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Generate recommendations for a table of requests, each with its own list size.

    Each user's longest list is computed once and reused for all of their requests. Requests that
    cannot be served are written to ``unanswered`` with a reason.
    """
    inputs = InputTables(spark, data_dir)
    requests = Requests(inputs.table("recommend_requests"))
    model, history = _fit_model_for_users(
        requests.users, inputs.usable_ratings(), penalty
    )
    tables = requests.answer(model, history, inputs.titles())
    return Store(spark, output_dir).write_together("requested_lists", tables)["lists"]


@scratch_scope()
def recommend_by_genre_taste(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_size: int = LIST_SIZE,
    penalty: float = SHARED_PENALTY,
) -> DataFrame:
    """Generate recommendations personalized by genre affinity for each requesting user."""
    inputs = InputTables(spark, data_dir)
    requesters = Requests(inputs.table("recommend_requests")).users
    model, history = _fit_model_for_users(requesters, inputs.usable_ratings(), penalty)
    recommendations = recommend_by_genre_affinity(
        model, inputs.table("movies"), history, list_size, penalty
    )
    enriched = with_titles(recommendations, inputs.titles())
    return Store(spark, output_dir).write("taste_recommendations", enriched)


@scratch_scope()
def seen_titles_for_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the distinct movies, with titles, that each requesting user has already rated."""
    inputs = InputTables(spark, data_dir)
    requesters = Requests(inputs.table("recommend_requests")).users
    history = attach(inputs.usable_ratings(), requesters.select(), how="left_semi")
    seen_movies = history.groupBy(*RATING_KEY_COLUMNS).agg(
        F.count("*").alias("n_ratings")
    )
    enriched = attach(seen_movies, Lookup.over(inputs.titles(), "movie_id"))
    return Store(spark, output_dir).write(
        "seen_titles", enriched.select(*RATING_KEY_COLUMNS, "title", "n_ratings")
    )


@scratch_scope()
def top_movies_by_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """List the top movies per genre label by regularized rating, for cold-start users."""
    inputs = InputTables(spark, data_dir)
    model = fit(inputs.usable_ratings(), _MOVIE_STAGE)
    scored_movies = (
        model.effects["movie"]
        .rows.join(inputs.table("movies"), "movie_id")
        .select(
            F.explode(genre_labels()).alias("label"),
            "movie_id",
            "title",
            F.col("movie_n").alias("n"),
            F.expr(f"{sql_double(model.mean)} + movie_effect AS prediction"),
        )
    )
    top_movies = top_k_per_group(
        scored_movies, ["label"], order_by_score_desc("prediction"), list_size
    )
    report = top_movies.select("label", "rank", "movie_id", "title", "n", "prediction")
    return Store(spark, output_dir).write("top_movies_by_genre", report)


@scratch_scope()
def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Measure how often recommended movies were liked in the validation set.

    The model is compared with a popularity baseline that recommends the most-rated unseen movies.
    """
    datasets = splits.experiment(InputTables(spark, data_dir))
    model, likes = run_in_parallel(
        spark,
        lambda: fit(datasets.train, _MOVIE_STAGE),
        lambda: get_unseen_likes(datasets.validation, datasets.dev),
    )
    users = materialize(
        likes.rows.groupBy("user_id")
        .agg(F.count("*").alias("n_liked"))
        .join(datasets.train.select("user_id").distinct(), "user_id", "left_semi")
        .withColumn("list_size", F.lit(LIST_SIZE))
    )

    def evaluate_ranking(score_column: str) -> DataFrame:
        scored_movies = model.effects["movie"].rows.selectExpr(
            "movie_id", f"{score_column} AS score"
        )
        return compute_ranking_metrics(
            FilmOrder(scored_movies).best_unseen(users, datasets.dev),
            likes,
            users,
            LIST_SIZE,
        )

    model_metrics, baseline_metrics = run_in_parallel(
        spark,
        lambda: evaluate_ranking("movie_effect"),
        lambda: evaluate_ranking("movie_n"),
    )
    comparison = union_with_label(
        "strategy", model=model_metrics, most_rated=baseline_metrics
    )
    return Store(spark, output_dir).write(
        "hit_rates", comparison.select("strategy", *model_metrics.columns)
    )


@scratch_scope()
def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Report how often each movie is recommended and how many training ratings it has."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    model = fit(datasets.train, REGULARIZED)
    by_movie = recommend(model, datasets.dev, inputs.titles()).groupBy(
        "movie_id", "title"
    )
    exposure, metrics = materialize_with_metrics(
        by_movie.agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
        ),
        n_served="coalesce(sum(n_first), 0)",
    )
    report = attach(exposure, model.effects["movie"].select("movie_n")).selectExpr(
        *exposure.columns,
        f"n_lists / {metrics['n_served']} AS user_share",
        "movie_n AS n_train",
    )
    return Store(spark, output_dir).write("recommendation_exposure", report)


def _fit_model_for_user(
    ratings: DataFrame, user_id: int, penalty: float
) -> AdditiveModel:
    """Fit movie effects on all ratings and a user effect for ``user_id`` only."""
    movie_model = fit(ratings, Penalties(movie=penalty))
    return movie_model.with_users(ratings.where(F.col("user_id") == user_id), penalty)


def _fit_model_for_users(
    users: Lookup, ratings: DataFrame, penalty: float
) -> tuple[AdditiveModel, DataFrame]:
    """Fit movie effects on all ratings and user effects for ``users`` only.

    Return the model and those users' ratings.
    """
    movie_model, history = run_in_parallel(
        ratings.sparkSession,
        lambda: fit(ratings, Penalties(movie=penalty)),
        lambda: materialize(
            attach(ratings.drop("ts"), users.select(), how="left_semi")
        ),
    )
    return movie_model.with_users(history, penalty), history
