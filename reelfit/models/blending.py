"""Linear and logistic regressions that use an additive model's effects as features."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.ratings import RATING_KEY_COLUMNS, is_liked
from reelfit.models.additive import (
    FULL,
    MOVIE_ATTRIBUTES,
    AdditiveModel,
    Penalties,
    fit,
)
from reelfit.operators.blocks import ROWS_PER_FIT_BLOCK, UserBlocks
from reelfit.runtime.files import Location
from reelfit.runtime.parallel import run_in_parallel
from reelfit.runtime.scratch import materialize_with_metrics

# One in this many user-movie pairs is held out to calibrate the like probability.
_CALIBRATION_SPLIT_MODULUS = 5
_LOGISTIC_PENALTY = 1e-4

# Variance below this threshold is rounding noise, so the effect is treated as constant.
_MIN_VARIANCE = 1e-24


@dataclass(frozen=True)
class EffectWeights:
    """An intercept and one weight per stage name."""

    intercept: float
    weights: dict[str, float]

    def combine(self) -> Column:
        """Return the intercept plus the weighted effects from :meth:`AdditiveModel.predict`."""
        terms = (
            weight * F.col(f"{stage}_effect") for stage, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_effect_weights(
    model: AdditiveModel, holdout: DataFrame
) -> EffectWeights | None:
    """Regress holdout ratings on the model's effects, or return ``None`` if none can be scored.

    A single aggregation computes the means and covariances. Constant or collinear effects get
    the minimum-norm least-squares weights.
    """
    columns = [*(stage.effect for stage in model.stages), "rating"]
    means, covariances = (
        model.predict(holdout)
        .where("prediction IS NOT NULL")
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(*(F.covar_pop(*pair) for pair in product(columns, columns))),
        )
        .first()
    )
    if means[-1] is None:
        return None
    covariance = np.reshape(covariances, (len(columns), len(columns)))
    has_variance = covariance.diagonal() > _MIN_VARIANCE
    covariance *= np.outer(has_variance, has_variance)
    weights = np.linalg.lstsq(covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-13)[0]
    return EffectWeights(
        intercept=float(means[-1] - weights @ means[:-1]),
        weights={
            stage.name: float(weight) for stage, weight in zip(model.stages, weights)
        },
    )


@dataclass(frozen=True)
class LikeModel:
    """Logistic regression on an additive model's effects that predicts the like probability."""

    effects: AdditiveModel
    log_odds: EffectWeights

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``probability`` column, which is null for an unknown user or movie."""
        model = self._folded(set(MOVIE_ATTRIBUTES) - set(pairs.columns))
        probability = 1 / (1 + F.exp(-model.log_odds.combine()))
        # Join users first to avoid carrying the movie effect through the user join.
        stages = sorted(model.effects.stages, key=lambda stage: stage.name != "user")
        scored = replace(model.effects, stages=tuple(stages)).predict(pairs)
        return scored.select(*pairs.columns, probability.alias("probability"))

    def save(self, folder: Location) -> None:
        self.effects.save(folder)
        (folder / "log_odds.json").write_json(asdict(self.log_odds))

    @classmethod
    def load(cls, folder: Location) -> LikeModel:
        log_odds = EffectWeights(**(folder / "log_odds.json").read_json())
        return cls(AdditiveModel.load(folder), log_odds)

    def _folded(self, features: set[str]) -> LikeModel:
        """Return an equivalent model with the weighted movie and ``features`` effects pre-summed."""
        model = self.effects
        weights = self.log_odds.weights
        merged_stages = tuple(stage for stage in model.stages if stage.name in features)
        if not merged_stages or "movie" not in weights:
            return self
        movie_weights = {
            name: weights[name] for name in ("movie", *(s.name for s in merged_stages))
        }
        other_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in movie_weights
        }
        movies = replace(model, stages=merged_stages).predict(
            model.effects["movie"].rows
        )
        merged_effect = (
            EffectWeights(0.0, movie_weights).combine().alias("movie_effect")
        )
        table = model.effects["movie"].part(movies.select("movie_id", merged_effect))
        stages = tuple(stage for stage in model.stages if stage not in merged_stages)
        return LikeModel(
            replace(model, stages=stages, effects={**model.effects, "movie": table}),
            replace(self.log_odds, weights={"movie": 1.0, **other_weights}),
        )


def fit_like_model(
    ratings: DataFrame, movie_features: DataFrame, penalties: Penalties = FULL
) -> LikeModel:
    """Fit the effects on all ratings and calibrate on pairs held out from a second fit.

    Calibrating on training data would make the model overconfident for users and movies with few
    ratings. Both fits and the holdout scoring share one shuffle of the ratings.
    """
    is_holdout = (
        F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(_CALIBRATION_SPLIT_MODULUS))
        == 0
    )
    projected = ratings.select(
        *RATING_KEY_COLUMNS,
        "rating",
        *(key for key in MOVIE_ATTRIBUTES if key in ratings.columns),
    )
    with UserBlocks(projected, projected.count(), ROWS_PER_FIT_BLOCK) as blocks:
        train_blocks = blocks.where(~is_holdout)
        holdout_blocks = blocks.where(is_holdout)

        def calibrate() -> EffectWeights:
            base_model = fit(
                ratings.where(~is_holdout), penalties, movie_features, train_blocks
            )
            return _fit_log_odds(base_model, holdout_blocks)

        fit_all = partial(fit, ratings, penalties, movie_features, blocks)
        return LikeModel(*run_in_parallel(ratings.sparkSession, fit_all, calibrate))


def _fit_log_odds(model: AdditiveModel, holdout: UserBlocks) -> EffectWeights:
    effect_cols = [stage.effect for stage in model.stages]
    scored = model.predict_known(holdout)
    examples, counts = materialize_with_metrics(
        scored.select(*effect_cols, is_liked().cast("double").alias("label")),
        likes="count_if(label = 1)",
        others="count_if(label = 0)",
    )
    if not (counts["likes"] and counts["others"]):
        return EffectWeights(
            math.log((counts["likes"] + 1) / (counts["others"] + 1)), {}
        )
    vectors = VectorAssembler(inputCols=effect_cols, outputCol="features").transform(
        examples
    )
    lr_model = LogisticRegression(regParam=_LOGISTIC_PENALTY, tol=1e-4).fit(vectors)
    names = [stage.name for stage in model.stages]
    return EffectWeights(
        lr_model.intercept, dict(zip(names, map(float, lr_model.coefficients)))
    )
