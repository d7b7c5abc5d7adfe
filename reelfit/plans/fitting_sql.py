"""DuckDB reference queries for the fitting and scoring jobs."""

from reelfit.plans.common_sql import (
    EVENTS_CTE,
    FULL_STAGES,
    GENRE_LABELS_CTE,
    UNREGULARIZED_STAGES,
    VALID_RATINGS_CTE,
    REGULARIZED_STAGES,
    YEAR,
    Stages,
    build_model_ctes,
    build_prediction_subquery,
    build_query,
    union_all,
)

GENRE_AFFINITY_CTES = f"""{VALID_RATINGS_CTE}, {GENRE_LABELS_CTE}, {build_model_ctes("model", "rated", REGULARIZED_STAGES)},
tastes AS (
    SELECT user_id, label, count(*) AS n, sum(rating - prediction) / (count(*) + 4.9e0) AS taste
    FROM {build_prediction_subquery("rated", "model", REGULARIZED_STAGES)} JOIN film_labels USING (movie_id)
    GROUP BY user_id, label)"""


def _effects_query(stages: Stages, key_name: str, key_type: str) -> str:
    mean_select = f"""SELECT 'mean' AS stage, NULL::{key_type} AS {key_name}, n, mu AS effect
        FROM model WHERE n > 0"""
    effect_selects = (
        f"SELECT '{key.removesuffix('_id')}', {key}::{key_type}, n, effect FROM model_{key}"
        for key in stages
    )
    return build_query(
        VALID_RATINGS_CTE,
        build_model_ctes("model", "rated", stages),
        union_all([mean_select, *effect_selects]),
    )


MOVIE_EFFECTS = build_query(
    VALID_RATINGS_CTE,
    build_model_ctes("model", "rated", UNREGULARIZED_STAGES),
    "SELECT movie_id, n, (SELECT mu FROM model) AS mu, effect FROM model_movie_id",
)

USER_EFFECTS = build_query(
    VALID_RATINGS_CTE,
    build_model_ctes("model", "rated", UNREGULARIZED_STAGES),
    "FROM model_user_id",
)

REGULARIZED_EFFECTS = _effects_query(REGULARIZED_STAGES, "key_id", "BIGINT")

FULL_MODEL_EFFECTS = _effects_query(FULL_STAGES, "stage_key", "VARCHAR")

USER_GENRE_AFFINITIES = build_query(GENRE_AFFINITY_CTES, "FROM tastes")

REQUESTED_PREDICTIONS = build_query(
    VALID_RATINGS_CTE,
    build_model_ctes("model", "rated", FULL_STAGES),
    f"asked AS (SELECT *, {YEAR} AS year FROM score_requests LEFT JOIN movies USING (movie_id))",
    f"""SELECT request_id, user_id, movie_id,
           ['none', 'user', 'movie', 'both'][
               1 + (user_id_effect IS NULL)::INT + 2 * (movie_id_effect IS NULL)::INT] AS missing,
           prediction
    FROM {build_prediction_subquery("asked", "model", FULL_STAGES)}""",
)

EFFECT_CHANGES = build_query(
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    """grown AS (
        SELECT user_id, movie_id, rating FROM rated
        UNION ALL SELECT user_id, movie_id, rating FROM used_events)""",
    build_model_ctes("earlier", "rated", REGULARIZED_STAGES),
    build_model_ctes("later", "grown", REGULARIZED_STAGES),
    union_all(
        f"""SELECT '{stage}' AS stage, {stage}_id AS key_id,
               (SELECT count(*) FROM used_events u WHERE u.{stage}_id = l.{stage}_id) AS n_added,
               e.effect AS old_effect, l.effect AS new_effect
        FROM later_{stage}_id l LEFT JOIN earlier_{stage}_id e USING ({stage}_id)"""
        for stage in ("movie", "user")
    ),
)
