"""Every job with a DuckDB reference query matches its results and uses scalable physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelfit.operators import skew
from reelfit.plans import (
    deployment,
    deployment_sql,
    evaluation,
    evaluation_sql,
    fitting,
    fitting_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    promotion,
    promotion_sql,
    quality,
    quality_sql,
    recommendations,
    recommendations_sql,
    splitting,
    splitting_sql,
    tuning,
    tuning_sql,
)
from reelfit.runtime.files import Location
from reelfit.runtime.session import session_settings
from reelfit.streaming import monitoring, results_sql, serving, tables
from tests.compare import assert_same_rows, get_physical_plan, query

SQL_BY_JOB = {
    ingest.parse_rating_lines: ingest_sql.PARSED_RATING_LINES,
    ingest.parse_movie_lines: ingest_sql.PARSED_MOVIE_LINES,
    ingest.ingest_text_delivery: ingest_sql.TEXT_DELIVERY,
    ingest.enrich_ratings: ingest_sql.ENRICHED_RATINGS,
    ingest.extract_release_year: ingest_sql.RELEASE_YEARS,
    ingest.merge_movie_catalog: ingest_sql.MERGED_CATALOG,
    ingest.merge_latest_ratings: ingest_sql.MERGED_LATEST_RATINGS,
    quality.audit_ratings: quality_sql.RATING_QUALITY_COUNTS,
    quality.catalog_mismatches: quality_sql.CATALOG_MISMATCHES,
    splitting.stratified_sample: splitting_sql.STRATIFIED_SAMPLE,
    splitting.holdout_split: splitting_sql.DEV_AND_VALIDATION,
    splitting.train_test_split: splitting_sql.TRAIN_AND_TEST,
    splitting.cold_start_rows: splitting_sql.COLD_START_ROWS,
    splitting.split_balance: splitting_sql.SPLIT_BALANCE,
    splitting.rating_distribution: splitting_sql.RATING_DISTRIBUTION,
    fitting.fit_movie_effects: fitting_sql.MOVIE_EFFECTS,
    fitting.fit_user_effects: fitting_sql.USER_EFFECTS,
    fitting.fit_regularized_model: fitting_sql.REGULARIZED_EFFECTS,
    fitting.fit_full_model: fitting_sql.FULL_MODEL_EFFECTS,
    fitting.fit_user_genre_tastes: fitting_sql.USER_GENRE_AFFINITIES,
    fitting.score_requested_pairs: fitting_sql.REQUESTED_PREDICTIONS,
    fitting.refit_with_new_ratings: fitting_sql.EFFECT_CHANGES,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.compare_model_steps: evaluation_sql.MODEL_STAGE_GAINS,
    evaluation.effect_ablation: evaluation_sql.ABLATION_ERRORS,
    evaluation.cross_validate_models: evaluation_sql.CROSS_VALIDATION_ERRORS,
    evaluation.backtest_by_year: evaluation_sql.YEARLY_BACKTEST,
    evaluation.error_by_support: evaluation_sql.ERRORS_BY_SUPPORT,
    evaluation.validate_full_model: evaluation_sql.FULL_MODEL_VALIDATION,
    evaluation.validate_movie_user_model: evaluation_sql.MOVIE_USER_VALIDATION,
    evaluation.predict_validation_ratings: evaluation_sql.VALIDATION_PREDICTIONS,
    evaluation.error_by_segment: evaluation_sql.ERRORS_BY_SEGMENT,
    evaluation.prediction_calibration: evaluation_sql.CALIBRATION,
    tuning.sweep_shared_penalty: tuning_sql.SHARED_PENALTY_CURVE,
    tuning.sweep_year_penalty: tuning_sql.YEAR_PENALTY_CURVE,
    tuning.sweep_genre_penalty: tuning_sql.GENRE_PENALTY_CURVE,
    tuning.sweep_separate_penalties: tuning_sql.SEPARATE_PENALTY_SURFACE,
    tuning.tune_and_validate: tuning_sql.TUNED_VALIDATION,
    profiles.movie_effect_histogram: profiles_sql.MOVIE_EFFECT_HISTOGRAM,
    profiles.movie_effect_summary: profiles_sql.MOVIE_EFFECT_SUMMARY,
    profiles.shrinkage_ranking: profiles_sql.SHRINKAGE_RANKS,
    profiles.year_profile: profiles_sql.YEAR_MEANS,
    profiles.movie_age_profile: profiles_sql.AGE_MEANS,
    profiles.genre_profile: profiles_sql.GENRE_RANKING,
    profiles.genre_extremes: profiles_sql.GENRE_EXTREMES,
    profiles.genre_label_profile: profiles_sql.LABEL_PROFILE,
    profiles.established_users: profiles_sql.ESTABLISHED_USERS,
    recommendations.recommend_for_user: recommendations_sql.CLIENT_RECOMMENDATIONS,
    recommendations.rank_catalog_for_user: recommendations_sql.CLIENT_CATALOG_SCORES,
    recommendations.recommend_for_all: recommendations_sql.ALL_RECOMMENDATIONS,
    recommendations.recommend_with_full_model: recommendations_sql.FULL_MODEL_RECOMMENDATIONS,
    recommendations.recommend_for_requests: recommendations_sql.REQUESTED_RECOMMENDATIONS,
    recommendations.recommend_by_genre_taste: recommendations_sql.GENRE_AFFINITY_RECOMMENDATIONS,
    recommendations.seen_titles_for_requests: recommendations_sql.SEEN_TITLES,
    recommendations.top_movies_by_genre: recommendations_sql.TOP_MOVIES_BY_GENRE,
    recommendations.recommendation_hit_rate: recommendations_sql.HIT_RATES,
    recommendations.recommendation_exposure: recommendations_sql.EXPOSURE,
    deployment.tune_store_and_serve: deployment_sql.TUNED_RECOMMENDATIONS,
    promotion.promote_better_model: promotion_sql.MODEL_COMPARISON,
    tables.stream_ingest_lines: results_sql.INGESTED_LINES,
    tables.stream_latest_ratings: results_sql.LATEST_RATINGS,
    tables.stream_movie_effects: results_sql.LIVE_MOVIE_EFFECTS,
    monitoring.stream_score_feed: results_sql.SCORED_EVENTS,
    monitoring.stream_daily_rmse: results_sql.DAILY_ERRORS,
    monitoring.stream_weekly_genre_profile: results_sql.WEEKLY_GENRE_MEANS,
    serving.stream_refresh_recommendations: results_sql.REFRESHED_LISTS,
}


@pytest.fixture(scope="module", params=["odd rows", "generated tables, salted joins"])
def data_dir(request, spark, odd_dir, data_root):
    """Input directory. The second case forces large-data code paths: no broadcast, many hot keys."""
    if request.param == "odd rows":
        yield odd_dir
        return
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        yield str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def plans():
    """Capture the physical plan of every table the jobs write, including scratch tables."""
    captured_plans = []
    write_table = Location.write_table

    def capture_plan_and_write(location, df, **options):
        captured_plans.append(get_physical_plan(df))
        return write_table(location, df, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "write_table", capture_plan_and_write)
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, data_dir, plans):
    """Run the selected jobs concurrently, since each leaves most cores idle on data this small."""

    def run_job(job):
        result_df = job(spark, data_dir)
        plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = {item.callspec.params.get("job") for item in module_items} - {
        None
    } or SQL_BY_JOB
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = query(data_dir, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


def test_plans_avoid_cross_joins_python_udfs_and_unpartitioned_windows(results, plans):
    assert plans
    for plan in plans:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan
        assert not ("Window " in plan and "Exchange SinglePartition" in plan)
