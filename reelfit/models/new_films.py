"""Cold-start model that estimates an unrated movie's effect from its genres and release year.

The model is a ridge regression on hashed indicator features for each genre label, the decade and
the half decade. Feature hashing fixes the model size and handles unseen labels and years.
One pass accumulates the normal equations of every fold, so cross-fitting costs no more than
a single fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.films import genre_labels
from reelfit.functions.numeric import sql_array, sql_double
from reelfit.runtime.files import Location
from reelfit.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

N_FOLDS = 5
RIDGE_PENALTY = 5.0

# Bucket 0 is the intercept. In the normal equations, the target comes after the last bucket.
_NUM_HASH_BUCKETS = 512


@dataclass(frozen=True)
class ColdStartModel:
    """Linear model with one weight per hash bucket."""

    weights: list[float]

    def estimate(self) -> Column:
        """Return the non-null estimated movie effect from the ``year`` and ``genres`` columns."""
        weights = F.expr(sql_array(map(sql_double, self.weights)))
        return F.aggregate(
            _hash_features(), F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )

    def save(self, folder: Location) -> None:
        (folder / "model.json").write_json({"weights": self.weights})

    @classmethod
    def load(cls, folder: Location) -> ColdStartModel:
        return cls(**(folder / "model.json").read_json())


def cross_fit(
    movies: DataFrame, n_folds: int = N_FOLDS, penalty: float = RIDGE_PENALTY
) -> tuple[ColdStartModel, DataFrame]:
    """Cross-fit on movies with ``movie_id, year, genres`` and a nullable ``observed_effect``.

    Returns the model fitted on all observations, for scoring new movies, and the input movies
    with an out-of-fold ``estimated_effect``.
    """
    fold = F.pmod(F.xxhash64("movie_id"), F.lit(n_folds))
    examples = movies.where("observed_effect IS NOT NULL").select(
        fold.alias("fold"), _hash_features().alias("slots"), "observed_effect"
    )
    entries = examples.mapInArrow(
        partial(_sum_products, n_folds=n_folds), "entry long, value double"
    )
    products = np.zeros((n_folds, _NUM_HASH_BUCKETS + 1, _NUM_HASH_BUCKETS + 1))
    for flat_index, value in entries.groupBy("entry").sum("value").collect():
        products.flat[flat_index] = value

    total_products = products.sum(axis=0)
    estimates = [
        F.when(
            fold == fold_id,
            _fit_ridge(total_products - fold_products, penalty).estimate(),
        )
        for fold_id, fold_products in enumerate(products)
    ]
    return _fit_ridge(total_products, penalty), movies.withColumn(
        "estimated_effect", F.coalesce(*estimates)
    )


def _hash_features() -> Column:
    def hash_to_bucket(*feature: Column) -> Column:
        return 1 + F.pmod(F.hash(*feature), F.lit(_NUM_HASH_BUCKETS - 1))

    year = F.col("year").cast("int")
    period_buckets = [
        hash_to_bucket(F.lit(length), F.floor(year / length)) for length in (10, 5)
    ]
    genre_buckets = F.transform(
        genre_labels(), lambda label: hash_to_bucket(F.lower(label))
    )
    return F.array_union(F.array(F.lit(0), *period_buckets), genre_buckets)


def _sum_products(
    batches: Iterator[pa.RecordBatch], n_folds: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero cross-product sums of the features and target, per fold."""
    products = np.zeros((n_folds, _NUM_HASH_BUCKETS + 1, _NUM_HASH_BUCKETS + 1))
    for batch in batches:
        buckets = batch["slots"]
        folds = batch["fold"].to_numpy()
        used_buckets, columns = np.unique(
            buckets.flatten().to_numpy(), return_inverse=True
        )
        design = np.zeros((len(batch), len(used_buckets) + 1))
        design[buckets.value_parent_indices().to_numpy(), columns] = 1
        design[:, -1] = batch["observed_effect"].to_numpy()
        indices = np.ix_(
            [*used_buckets, _NUM_HASH_BUCKETS], [*used_buckets, _NUM_HASH_BUCKETS]
        )
        for fold in range(n_folds):
            fold_design = design[folds == fold]
            products[fold][indices] += fold_design.T @ fold_design
    flat_indices = np.flatnonzero(products)
    yield pa.record_batch({"entry": flat_indices, "value": products.flat[flat_indices]})


def _fit_ridge(products: np.ndarray, penalty: float) -> ColdStartModel:
    gram = products[:_NUM_HASH_BUCKETS, :_NUM_HASH_BUCKETS]
    moments = products[:_NUM_HASH_BUCKETS, _NUM_HASH_BUCKETS]
    return ColdStartModel(
        np.linalg.solve(gram + penalty * np.eye(_NUM_HASH_BUCKETS), moments).tolist()
    )
