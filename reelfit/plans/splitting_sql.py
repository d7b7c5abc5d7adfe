"""DuckDB reference queries for the sampling and splitting jobs."""

from reelfit.plans.common_sql import (
    VALID_RATINGS_CTE,
    SPLIT_CTES,
    build_strata_ctes,
    build_query,
    union_all,
)

STRATIFIED_SAMPLE = build_query(
    SPLIT_CTES,
    "SELECT user_id, movie_id, rating, ts, band FROM rated_drawn WHERE drawn",
)

DEV_AND_VALIDATION = build_query(
    SPLIT_CTES,
    "SELECT *, 'dev' AS split FROM dev UNION ALL SELECT *, 'validation' FROM validation",
)

TRAIN_AND_TEST = build_query(
    SPLIT_CTES,
    "SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test",
)

COLD_START_ROWS = build_query(
    SPLIT_CTES,
    union_all(
        f"""SELECT user_id, movie_id, rating, ts, '{outcome}' AS fate, missing
        FROM {table} WHERE drawn AND missing <> 'none'"""
        for outcome, table in (("returned", "rated_drawn"), ("dropped", "dev_drawn"))
    ),
)

SPLIT_BALANCE = build_query(
    SPLIT_CTES,
    union_all(
        f"""SELECT '{split_name}' AS split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
               count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
               stddev_samp(rating) AS sd_rating
        FROM {split_name}"""
        for split_name in ("dev", "validation", "train", "test")
    ),
)

RATING_DISTRIBUTION = build_query(
    VALID_RATINGS_CTE,
    build_strata_ctes("rated"),
    """SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
           sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cumulative_share, band
    FROM rated_banded GROUP BY rating, band""",
)
