"""DuckDB reference queries for the recommendation jobs, using a full user-movie cross join."""

from reelfit.plans.common_sql import (
    FULL_STAGES,
    GENRE_LABELS_CTE,
    VALID_RATINGS_CTE,
    REGULARIZED_STAGES,
    SPLIT_CTES,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
    union_all,
)
from reelfit.plans.fitting_sql import GENRE_AFFINITY_CTES

MOVIE_EFFECT_SCORES = "(SELECT movie_id, effect AS score FROM model_movie_id)"


def build_ranked_unseen_subquery(
    movie_scores: str, history: str, user_effects: str = "model_user_id"
) -> str:
    """Build a subquery that ranks movies by ``score`` per user, excluding those in ``history``."""
    return f"""(
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank,
           movie_id, (SELECT mu FROM model) + effect + score AS prediction
    FROM (SELECT user_id, effect, movie_id, score FROM {user_effects}, {movie_scores})
    ANTI JOIN {history} USING (user_id, movie_id))"""


_RECOMMENDATION_CTES = f"""{SPLIT_CTES}, {build_model_ctes("model", "train", REGULARIZED_STAGES)},
lists AS {build_ranked_unseen_subquery(MOVIE_EFFECT_SCORES, "dev")}"""

_SELECT_TOP_FIVE = """SELECT user_id, rank, movie_id, title, prediction
    FROM lists LEFT JOIN movies USING (movie_id) WHERE rank <= 5"""

CLIENT_RECOMMENDATIONS = build_query(
    _RECOMMENDATION_CTES, f"{_SELECT_TOP_FIVE} AND user_id = 31324"
)

CLIENT_CATALOG_SCORES = build_query(
    _RECOMMENDATION_CTES,
    """SELECT movie_id, mu + m.effect + u.effect AS prediction, rank IS NULL AS seen, rank
    FROM model, model_user_id u,
         model_movie_id m LEFT JOIN (FROM lists WHERE user_id = 31324) USING (movie_id)
    WHERE u.user_id = 31324""",
)

ALL_RECOMMENDATIONS = build_query(_RECOMMENDATION_CTES, _SELECT_TOP_FIVE)

FULL_MODEL_RECOMMENDATIONS = build_query(
    VALID_RATINGS_CTE,
    build_model_ctes("model", "rated", FULL_STAGES),
    f"""films AS (
        SELECT DISTINCT movie_id, movie_id_effect + year_effect + genres_effect AS score
        FROM {build_prediction_subquery("rated", "model", FULL_STAGES)})""",
    f"lists AS {build_ranked_unseen_subquery('films', 'rated')}",
    _SELECT_TOP_FIVE,
)

REQUESTED_RECOMMENDATIONS = build_query(
    VALID_RATINGS_CTE,
    build_model_ctes("model", "rated", REGULARIZED_STAGES),
    "askers AS (FROM model_user_id SEMI JOIN recommend_requests USING (user_id))",
    f"""SELECT request_id, user_id, rank, movie_id, title, prediction
    FROM recommend_requests JOIN {build_ranked_unseen_subquery(MOVIE_EFFECT_SCORES, "rated", "askers")} USING (user_id)
    LEFT JOIN movies USING (movie_id)
    WHERE rank <= coalesce(list_size, 5)""",
)

GENRE_AFFINITY_RECOMMENDATIONS = build_query(
    GENRE_AFFINITY_CTES,
    "askers AS (FROM model_user_id SEMI JOIN recommend_requests USING (user_id))",
    """pairs AS (
        SELECT user_id, movie_id, mu + u.effect + m.effect AS base
        FROM model, askers u, model_movie_id m)""",
    """lists AS (
        SELECT user_id, movie_id, base + avg(coalesce(taste, 0)) AS prediction,
               row_number() OVER (
                   PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS rank
        FROM pairs ANTI JOIN rated USING (user_id, movie_id)
        LEFT JOIN film_labels USING (movie_id) LEFT JOIN tastes USING (user_id, label)
        GROUP BY user_id, movie_id, base)""",
    _SELECT_TOP_FIVE,
)

SEEN_TITLES = build_query(
    VALID_RATINGS_CTE,
    """SELECT user_id, movie_id, title, count(*) AS n_ratings
    FROM rated SEMI JOIN recommend_requests USING (user_id) GROUP BY ALL""",
)

TOP_MOVIES_BY_GENRE = build_query(
    VALID_RATINGS_CTE,
    GENRE_LABELS_CTE,
    build_model_ctes("model", "rated", {"movie_id": 4.9}),
    """SELECT label,
           row_number() OVER (
               PARTITION BY label ORDER BY round(mu + effect, 9) DESC, movie_id) AS rank,
           movie_id, title, m.n, mu + effect AS prediction
    FROM model, model_movie_id m JOIN film_labels USING (movie_id) JOIN movies USING (movie_id)
    QUALIFY rank <= 5""",
)

HIT_RATES = build_query(
    _RECOMMENDATION_CTES,
    f"popular AS {build_ranked_unseen_subquery('(SELECT movie_id, n AS score FROM model_movie_id)', 'dev')}",
    """likes AS (
        SELECT DISTINCT user_id, movie_id
        FROM validation ANTI JOIN dev USING (user_id, movie_id) SEMI JOIN train USING (user_id)
        WHERE rating >= 4)""",
    union_all(
        f"""SELECT '{strategy}' AS strategy, count(*) AS n_users,
               coalesce(sum(hits), 0)::BIGINT AS n_hits, avg((hits > 0)::INT) AS hit_rate,
               sum(hits) / (5 * count(*)) AS precision_at_5, avg(hits / n_liked) AS recall_at_5
        FROM (
            SELECT count(*) AS n_liked, count(*) FILTER (rank <= 5) AS hits
            FROM likes LEFT JOIN {ranking_cte} USING (user_id, movie_id) GROUP BY user_id)"""
        for strategy, ranking_cte in (("model", "lists"), ("most_rated", "popular"))
    ),
)

EXPOSURE = build_query(
    _RECOMMENDATION_CTES,
    f"""SELECT movie_id, title, count(*) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
           count(*) / (SELECT count(DISTINCT user_id) FROM lists) AS user_share, n AS n_train
    FROM ({_SELECT_TOP_FIVE}) JOIN model_movie_id USING (movie_id) GROUP BY movie_id, title, n""",
)
