"""DuckDB reference queries for the deployment jobs."""

from reelfit.plans.common_sql import FULL_STAGES, build_prediction_subquery, build_query
from reelfit.plans.recommendations_sql import build_ranked_unseen_subquery
from reelfit.plans.study_sql import ARCHIVE_SPLIT_CTES
from reelfit.plans.tuning_sql import TUNED_MODEL_CTES, TUNING_CTES

TUNED_RECOMMENDATIONS = build_query(
    TUNED_MODEL_CTES,
    f"""film_scores AS (
        SELECT DISTINCT movie_id, movie_id_effect + year_effect + genres_effect AS score
        FROM {build_prediction_subquery("dev", "model", FULL_STAGES)})""",
    "askers AS (FROM model_user_id SEMI JOIN recommend_requests USING (user_id))",
    f"""SELECT request_id, user_id, rank, movie_id, title, prediction, shared_penalty, genre_penalty
    FROM chosen,
         recommend_requests JOIN {build_ranked_unseen_subquery("film_scores", "dev", "askers")} USING (user_id)
         LEFT JOIN movies USING (movie_id)
    WHERE rank <= coalesce(list_size, 5)""",
)

# Like the other archive queries, this one reads from an ``archive_lines`` table.
DELIVERY_TUNING_POINTS = build_query(
    ARCHIVE_SPLIT_CTES,
    TUNING_CTES,
    "sizes AS (SELECT (SELECT count(*) FROM train) AS n_fit, count(*) AS n_eval FROM test)",
    """SELECT 'shared' AS stage, grid_id, movie_penalty AS shared_penalty,
           NULL::DOUBLE AS genre_penalty, n_fit, n_eval, rmse, is_best AS chosen
    FROM two_stage_curve, sizes WHERE EXISTS (FROM chosen)
    UNION ALL
    SELECT 'genre', grid_id, shared_penalty, penalty, n_fit, n_eval, rmse, is_best
    FROM last_stage_curve, sizes, chosen
    UNION ALL
    SELECT 'validation', 0, shared_penalty, genre_penalty, (SELECT count(*) FROM dev),
           (SELECT count(*) FROM validation), validation_rmse, true
    FROM chosen""",
)
