"""Jobs that compare models on the test set and evaluate the final model on the validation set."""

from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.numeric import SCORE_DECIMALS, floor_power_of_two, rmse
from reelfit.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    assign_fold,
    rating_day,
)
from reelfit.models.additive import (
    FULL,
    REGULARIZED,
    SHARED_PENALTY,
    UNREGULARIZED,
    AdditiveModel,
    Penalties,
    fit,
    build_model_variants,
)
from reelfit.models.backfit import backfit
from reelfit.models.grid import fold_errors, compute_holdout_errors
from reelfit.models.two_stage import backtest
from reelfit.models.validation import compute_stage_gains, validate, with_stage_errors
from reelfit.operators.bootstrap import RESAMPLES, rmse_interval
from reelfit.operators.lookup import attach
from reelfit.operators.splits import TEST_SAMPLE
from reelfit.plans.sets import STANDARD_SPLITS, Splits
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize, scratch_scope
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.inputs import InputTables
from reelfit.sources.store import Store

CALIBRATION_BINS_PER_STAR = 4


@scratch_scope()
def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Fit six models of increasing complexity on the training set and compare their test RMSE."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.of_any_source(inputs)
    variants = build_model_variants(penalties)
    errors = compute_holdout_errors(
        datasets.flagged_dev, variants.values(), splits.film_traits(inputs)
    )
    rows = [
        (model_no, method, errors[params].rmse)
        for model_no, (method, params) in enumerate(variants.items(), start=1)
    ]
    leaderboard = create_small_dataframe(
        spark, rows, "model_no long, method string, rmse double"
    )
    return (
        Store(spark, output_dir).write("leaderboard", leaderboard).orderBy("model_no")
    )


@scratch_scope()
def compare_model_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute each leaderboard model's MSE gain over the previous one, with its standard error.

    An ``mse_gain`` within two standard errors of zero may be due to sampling noise across users.
    """
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    unregularized, full = run_in_parallel(
        spark,
        lambda: fit(datasets.train, UNREGULARIZED),
        lambda: fit(datasets.train, FULL, inputs.film_traits()),
    )
    # Models 1-3 are the unregularized model's stages; 4-6 are the full model's last three stages.
    stage_errors = with_stage_errors(
        full, with_stage_errors(unregularized, datasets.drawn, "plain"), "shrunk"
    )
    gains = compute_stage_gains(
        stage_errors.selectExpr(
            "user_id", "concat(plain, slice(shrunk, 3, 3)) AS errors"
        )
    )
    report = gains.selectExpr(
        "step + 2L AS model_no", "n_test", "mse_gain", "standard_error"
    )
    return Store(spark, output_dir).write("model_steps", report).orderBy("model_no")


@scratch_scope()
def effect_ablation(
    spark: SparkSession,
    data_dir: str,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Refit the full model without each effect in turn and report the test RMSE."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.of_any_source(inputs)
    variants = {"none": penalties}
    for stage in penalties.stages():
        variants[stage.name] = replace(penalties, **{stage.name: None})
    errors = compute_holdout_errors(
        datasets.flagged_dev, variants.values(), splits.film_traits(inputs)
    )
    rows = [
        (ablated_effect, errors[params].rmse)
        for ablated_effect, params in variants.items()
    ]
    return create_small_dataframe(spark, rows, "left_out string, rmse double")


@scratch_scope()
def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    seed: int = TEST_SAMPLE.seed,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compare the six models using k-fold cross-validation on the development set."""
    inputs = InputTables(spark, data_dir)
    dev = splits.holdout(inputs).dev
    dev_with_folds = materialize(
        dev.withColumn("fold", assign_fold(seed, n_folds)).drop("ts")
    )
    variants = build_model_variants().values()
    rows = [
        (fold, model_no, *errors[params])
        for fold, errors in enumerate(
            fold_errors(dev_with_folds, n_folds, variants, inputs.film_traits())
        )
        for model_no, params in enumerate(variants, start=1)
    ]
    schema = "fold long, model_no long, n_fit long, n_eval long, rmse double"
    return create_small_dataframe(spark, rows, schema)


@scratch_scope()
def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the regularized model on each calendar year, training on all earlier years."""
    ratings = (
        InputTables(spark, data_dir)
        .usable_ratings()
        .withColumn("period", F.year(rating_day()))
    )
    rows = [
        (year, metrics.n_fit, n_rows, metrics.n_eval, metrics.rmse)
        for year, (n_rows, metrics) in backtest(ratings.dropna(subset="period")).items()
    ]
    schema = "rating_year long, n_fit long, n_rows long, n_scored long, rmse double"
    return create_small_dataframe(spark, rows, schema)


@scratch_scope()
def backfit_full_model(
    spark: SparkSession,
    data_dir: str,
    sweeps: int = 10,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Backfit the four effects and report the train and test RMSE after each iteration."""
    inputs = InputTables(spark, data_dir)
    datasets = splits.experiment(inputs)
    errors = islice(backfit(datasets.flagged_dev, inputs.film_traits()), sweeps)
    rows = [(iteration, *metrics) for iteration, metrics in enumerate(errors, start=1)]
    return create_small_dataframe(
        spark, rows, "round_no long, train_rmse double, test_rmse double"
    )


@scratch_scope()
def error_by_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compare test RMSE with and without regularization, by training ratings per movie or user."""
    datasets = splits.experiment(InputTables(spark, data_dir))
    unregularized, regularized = run_in_parallel(
        spark,
        lambda: fit(datasets.train, UNREGULARIZED),
        lambda: fit(datasets.train, REGULARIZED),
    )
    scored = unregularized.errors(datasets.drawn).dropna(subset="error")
    unregularized_errors = scored.selectExpr(*RATING_COLUMNS, "error AS plain_error")
    counts = [
        unregularized.effects[stage.name].select(stage.count)
        for stage in unregularized.stages
    ]
    report = (
        attach(regularized.errors(unregularized_errors), *counts)
        .selectExpr(
            "*", "stack(2, 'movie', movie_n, 'user', user_n) AS (side, n_train)"
        )
        .groupBy("side", floor_power_of_two("n_train").alias("support"))
        .agg(
            F.count("*").alias("n"),
            rmse(F.col("plain_error")).alias("rmse_plain"),
            rmse(F.col("error")).alias("rmse_regularized"),
        )
    )
    return Store(spark, output_dir).write("error_by_support", report)


@scratch_scope()
def validate_full_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Refit the four-effect model on the development set, save it and report validation RMSE."""
    inputs = InputTables(spark, data_dir)
    provenance = inputs.origin(
        "ratings",
        "movies",
        validation_draw=splits.validation_draw,
        stages=penalties.stages(),
    )
    model, validation = _fit_on_dev(inputs, penalties, splits)
    report = _validation_report(model, validation)
    model.publish(Store(spark, output_dir), "validated_model", provenance)
    return report


@scratch_scope()
def validate_movie_user_model(
    spark: SparkSession,
    data_dir: str,
    penalty: float = SHARED_PENALTY,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Refit the movie and user model on the development set and report validation RMSE."""
    holdout = splits.holdout(InputTables(spark, data_dir))
    return _validation_report(
        fit(holdout.dev, Penalties(penalty, penalty)), holdout.validation
    )


@scratch_scope()
def predict_validation_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Score the validation set with the final model, including each effect's contribution."""
    predictions = _validation_errors(spark, data_dir, penalties, splits).selectExpr(
        *RATING_COLUMNS,
        "movie_effect",
        "user_effect",
        "year_effect",
        "genres_effect AS genre_effect",
        "prediction",
    )
    return Store(spark, output_dir).write("validation_predictions", predictions)


@scratch_scope()
def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Report the final model's bias and RMSE by release year and by genre combination."""
    report = (
        _validation_errors(spark, data_dir, penalties, splits)
        .unpivot("error", ["year", "genres"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n"),
            F.avg("error").alias("mean_error"),
            rmse(F.col("error")).alias("rmse"),
        )
    )
    return Store(spark, output_dir).write("error_by_segment", report)


@scratch_scope()
def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compare mean predicted and actual ratings per bin, and count out-of-range predictions."""
    rounded_prediction = F.round("prediction", SCORE_DECIMALS)
    bin_index = F.floor(rounded_prediction * CALIBRATION_BINS_PER_STAR)
    report = (
        _validation_errors(spark, data_dir, penalties, splits)
        .groupBy(
            bin_index.alias("bin"),
            (bin_index / CALIBRATION_BINS_PER_STAR).alias("lower_edge"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(~rounded_prediction.between(MIN_RATING, MAX_RATING)).alias(
                "n_off_scale"
            ),
        )
    )
    return Store(spark, output_dir).write("prediction_calibration", report)


@scratch_scope()
def bootstrap_validation_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resamples: int = RESAMPLES,
    penalties: Penalties = FULL,
    splits: Splits = STANDARD_SPLITS,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the final model's validation RMSE."""
    interval = rmse_interval(
        _validation_errors(spark, data_dir, penalties, splits), resamples
    )
    return Store(spark, output_dir).write("validation_rmse_interval", interval)


def _fit_on_dev(
    inputs: InputTables, penalties: Penalties, splits: Splits
) -> tuple[AdditiveModel, DataFrame]:
    """Fit a model on the development set and return it with the held-out validation set."""
    holdout = splits.holdout(inputs)
    return fit(holdout.dev, penalties, inputs.film_traits()), holdout.validation


def _validation_errors(
    spark: SparkSession, data_dir: str, penalties: Penalties, splits: Splits
) -> DataFrame:
    model, validation = _fit_on_dev(InputTables(spark, data_dir), penalties, splits)
    return model.errors(validation)


def _validation_report(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    n_dev, n_validation, validation_rmse = validate(model, validation)
    schema = "n_dev long, n_validation long, mu double, rmse double"
    return create_small_dataframe(
        validation.sparkSession,
        [(n_dev, n_validation, model.mean, validation_rmse)],
        schema,
    )
