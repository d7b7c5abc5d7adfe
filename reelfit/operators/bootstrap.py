"""Single-pass Poisson bootstrap confidence interval for RMSE.

For each resample, every batch of errors is sampled with replacement, using a Poisson-distributed
sample size. Across all batches this amounts to drawing about n values from all n errors, and
only a count and a sum are shuffled per resample and task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

RESAMPLES = 400


def rmse_interval(
    errors: DataFrame,
    resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row of ``n, rmse, ci_low, ci_high`` for a non-null ``error`` column."""
    partial_sums = errors.selectExpr("error * error AS square").mapInArrow(
        partial(_resample, resamples=resamples, seed=seed),
        "resample long, n long, squares double",
    )
    resample_stats = partial_sums.groupBy("resample").agg(
        F.expr("sum(n) AS n"), F.expr("sqrt(try_divide(sum(squares), sum(n))) AS rmse")
    )
    is_original = F.col("resample") == 0
    resampled_rmse = F.when(~is_original, F.col("rmse"))
    return resample_stats.agg(
        F.coalesce(F.max(F.when(is_original, F.col("n"))), F.lit(0)).alias("n"),
        F.max(F.when(is_original, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, (1 - confidence) / 2).alias("ci_low"),
        F.percentile(resampled_rmse, (1 + confidence) / 2).alias("ci_high"),
    )


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count and sum of squares per resample. Index 0 is the original sample."""
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    counts = np.zeros(resamples + 1, dtype=np.int64)
    sums = np.zeros(resamples + 1)
    for batch in batches:
        squared_errors = batch["square"].to_numpy()
        sizes = rng.poisson(len(squared_errors), resamples)
        counts += [len(squared_errors), *sizes]
        sums += [
            squared_errors.sum(),
            *(rng.choice(squared_errors, size).sum() for size in sizes),
        ]
    yield pa.record_batch(
        {"resample": np.arange(resamples + 1), "n": counts, "squares": sums}
    )
