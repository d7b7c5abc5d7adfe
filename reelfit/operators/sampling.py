"""Exact, deterministic sampling, stratified by rating quartile.

Each rating gets a sample key derived from its content and a seed. The sample for a stratum
(``band``) is the rows with the lowest keys. The cutoff key is found by rank instead of by sorting,
so sampling reduces to a filter. The result does not depend on partitioning or row order.

Sample keys are uniform, so only keys up to slightly above the sampling fraction are candidates.
Cutoffs are computed from the candidates alone, without copying the full log. If a stratum has too
few candidates, which heavy duplication can cause, all of its ratings become candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_array, sql_double
from reelfit.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    rating_digest,
    digest_below,
    digest_to_sample_key,
)
from reelfit.operators.order_statistics import (
    Population,
    RankedValue,
    Selection,
    select_ranks,
)
from reelfit.operators.ranking import with_running_total
from reelfit.operators.skew import explode_range, repartition_for_parallelism
from reelfit.runtime.scratch import materialize, materialize_compactly, observe_metrics

_RATING_KEY_COLUMNS = ("user_id", "movie_id", "ts")
_QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
_HALF_STAR_RATINGS = tuple(half / 2 for half in range(1, 11))
# Ratio of the candidate fraction to the sampling fraction.
_OVERSAMPLING_FACTOR = 1.2


def compute_sample_size(count: int, fraction: float) -> int:
    """Return ``ceil(count * fraction)``, treating ``fraction`` as an exact decimal."""
    return math.ceil(Fraction(str(fraction)) * count)


@dataclass(frozen=True)
class SampleSpec:
    """The per-stratum sampling fraction and the random seed."""

    fraction: float
    seed: int

    def __post_init__(self):
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"fraction must be above 0 and at most 1, got {self.fraction}"
            )

    @property
    def ticket_column(self) -> str:
        return f"_ticket_{self.seed}"

    def shortlists(self, digests: Column) -> Column:
        return digest_below(digests, _OVERSAMPLING_FACTOR * self.fraction)

    def quota(self, stratum_size: int) -> int:
        return compute_sample_size(stratum_size, self.fraction)


@dataclass(frozen=True)
class Strata:
    """Cut points between rating strata and the row count of each stratum."""

    cuts: tuple[float, ...]
    sizes: tuple[int, ...]

    @property
    def sql(self) -> str:
        """SQL for a rating's 1-based stratum. A rating on a cut point falls in the lower one."""
        above_cuts = [f"int(rating > {sql_double(cut)})" for cut in self.cuts]
        return f"({' + '.join(['1', *above_cuts])})"


@dataclass(frozen=True)
class RatingCounts:
    """Cumulative counts of valid ratings below, and at or below, each half-star value.

    They are collected during a write, which almost always avoids a separate pass for quartiles.
    """

    counts: tuple[int, ...]

    @classmethod
    def while_storing(
        cls, ratings: DataFrame, count_condition: str = "true", stored: str = "true"
    ) -> tuple[DataFrame, RatingCounts]:
        """Count rows matching ``count_condition`` while materializing those matching ``stored``."""
        predicates = [
            f"rating {op} {rating}D"
            for rating in _HALF_STAR_RATINGS
            for op in ("<", "<=")
        ]
        aggregates = {
            f"n{i}": f"count_if({predicate} AND {count_condition})"
            for i, predicate in enumerate(predicates)
        }
        observed_df, observation = observe_metrics(ratings, **aggregates)
        materialized_df = materialize_compactly(observed_df.where(stored))
        metrics = observation.get
        return materialized_df, cls(tuple(metrics[name] for name in aggregates))

    def __sub__(self, other: RatingCounts) -> RatingCounts:
        return RatingCounts(
            tuple(left - right for left, right in zip(self.counts, other.counts))
        )

    def around_quartiles(self) -> Selection | None:
        """Return the values at the quartile ranks, or None if any is not a half-star value."""
        size = self.counts[-1]
        ranks = _quartile_ranks(size)
        values_by_rank = {
            rank: RankedValue(rating, n_below, n_at_or_below - n_below)
            for rating, n_below, n_at_or_below in zip(
                _HALF_STAR_RATINGS, self.counts[::2], self.counts[1::2]
            )
            for rank in ranks
            if n_below < rank <= n_at_or_below
        }
        return (
            Selection(size, values_by_rank) if values_by_rank.keys() == ranks else None
        )


def compute_quartile_strata(
    ratings: DataFrame, rating_counts: RatingCounts | None = None
) -> Strata:
    """Build strata from the exact, interpolated quartiles, using distinct cuts above the minimum."""
    selection = rating_counts and rating_counts.around_quartiles()
    if selection is None:
        population = Population("true", MIN_RATING, MAX_RATING)
        [selection] = select_ranks(ratings, "rating", [population], _quartile_ranks)
    size, values_by_rank = selection
    if size == 0:
        return Strata((), (0,))

    cumulative_counts = {}
    for quartile in _QUARTILES:
        position = 1 + (size - 1) * quartile
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        cut = lower.value + float(position % 1) * (upper.value - lower.value)
        if cut > values_by_rank[1].value:
            cumulative_counts[cut] = lower.n_below + lower.n_equal
    offsets = [0, *cumulative_counts.values(), size]
    return Strata(
        tuple(cumulative_counts),
        tuple(end - start for start, end in zip(offsets, offsets[1:])),
    )


def with_sample_candidates(
    ratings: DataFrame, spec: SampleSpec
) -> tuple[DataFrame, RatingCounts]:
    """Return all ratings, with sample keys on the candidate rows, and their rating counts.

    Only the candidates are materialized. The other ratings are re-read from the log on each use,
    at the cost of one hash per row; filtering for sampled ratings skips them entirely.
    """
    sample_key_col = spec.ticket_column
    candidates_df, rating_counts = RatingCounts.while_storing(
        _with_sample_keys(ratings, spec), stored=f"`{sample_key_col}` IS NOT NULL"
    )
    non_candidates_df = _repartition_for_hashing(ratings).where(
        ~spec.shortlists(rating_digest(spec.seed))
    )
    return (
        candidates_df.unionByName(non_candidates_df, allowMissingColumns=True),
        rating_counts,
    )


def materialize_with_sample_keys(
    ratings: DataFrame, *specs: SampleSpec
) -> tuple[DataFrame, RatingCounts]:
    """Like :func:`with_sample_candidates`, but materialize all ratings so each is hashed once.

    This is worthwhile for model fitting, which scans the unsampled ratings repeatedly.
    """
    return RatingCounts.while_storing(_with_sample_keys(ratings, *specs))


def stratified_draw(
    ratings: DataFrame, spec: SampleSpec, rating_counts: RatingCounts | None = None
) -> DataFrame:
    """Add ``band`` and ``drawn`` to valid ratings, sampling exactly the quota of each stratum.

    Rows are selected in order of digest, then rating, then their remaining columns. If the ratings
    already have sample keys, their precomputed ``rating_counts`` may be passed too.
    """
    keyed_df = ratings
    sample_key_sql = f"`{spec.ticket_column}`"
    if spec.ticket_column not in ratings.columns:
        keyed_df, rating_counts = with_sample_candidates(ratings, spec)
    strata = compute_quartile_strata(ratings, rating_counts)
    stratified_df = keyed_df.withColumn("band", F.expr(f"bigint({strata.sql})"))
    cutoffs = _find_sample_cutoffs(stratified_df, spec, strata)
    if underfilled_strata := [
        stratum for stratum, cutoff in cutoffs.items() if cutoff is None
    ]:
        needs_key = F.isnull(F.col(sample_key_sql)) & F.col("band").isin(
            underfilled_strata
        )
        backfilled_df = stratified_df.where(needs_key).withColumn(
            spec.ticket_column, digest_to_sample_key(rating_digest(spec.seed))
        )
        stratified_df = stratified_df.where(~needs_key).unionByName(
            materialize(backfilled_df)
        )
        cutoffs = _find_sample_cutoffs(stratified_df, spec, strata)

    untied_df = stratified_df
    tie_broken_dfs = []
    cutoff_keys = [None] * len(strata.sizes)
    for stratum, cutoff in cutoffs.items():
        cutoff_keys[stratum - 1] = cutoff.value
        if (
            remaining_quota := spec.quota(strata.sizes[stratum - 1]) - cutoff.n_below
        ) < cutoff.n_equal:
            tie_condition = (
                f"band = {stratum} AND {sample_key_sql} <=> {sql_double(cutoff.value)}"
            )
            untied_df = untied_df.where(f"NOT ({tie_condition})")
            tie_broken_dfs.append(
                _break_cutoff_ties(
                    stratified_df.where(tie_condition), spec, remaining_quota
                )
            )

    cutoff_sql = f"{sql_array(map(sql_double, cutoff_keys))}[{strata.sql} - 1]"
    is_sampled = F.expr(
        f"{sample_key_sql} IS NOT NULL AND {sample_key_sql} <= {cutoff_sql}"
    )
    flagged_df = untied_df.withColumn("drawn", is_sampled)
    for tie_broken_df in tie_broken_dfs:
        flagged_df = flagged_df.unionByName(tie_broken_df)
    return flagged_df.drop(spec.ticket_column)


def _with_sample_keys(ratings: DataFrame, *specs: SampleSpec) -> DataFrame:
    """Add a sample key column per spec. Non-candidates get null, which takes no storage space."""
    digests = {spec.ticket_column: rating_digest(spec.seed) for spec in specs}
    hashed_df = _repartition_for_hashing(ratings).withColumns(digests)
    digest_cols = {spec: F.col(f"`{spec.ticket_column}`") for spec in specs}
    return hashed_df.withColumns(
        {
            spec.ticket_column: F.when(
                spec.shortlists(digest_cols[spec]),
                digest_to_sample_key(digest_cols[spec]),
            )
            for spec in digest_cols
        }
    )


def _repartition_for_hashing(ratings: DataFrame) -> DataFrame:
    """Repartition for hashing only if most cores would be idle, since it costs a full shuffle."""
    half_cores = ratings.sparkSession.sparkContext.defaultParallelism / 2
    # A file may contain a single row group, in which case only one of its splits reads data.
    if (
        half_cores <= ratings.rdd.getNumPartitions() <= 2 * half_cores
        and len(ratings.inputFiles()) >= half_cores
    ):
        return ratings
    return repartition_for_parallelism(ratings, *_RATING_KEY_COLUMNS)


def _find_sample_cutoffs(
    df: DataFrame, spec: SampleSpec, strata: Strata
) -> dict[int, RankedValue | None]:
    """Return each non-empty stratum's cutoff key, or None where it has too few candidates."""
    populations = {
        stratum: Population(
            f"band = {stratum}", *_estimate_cutoff_bounds(spec, size), size
        )
        for stratum, size in enumerate(strata.sizes, start=1)
    }
    candidates_df = df.where(f"`{spec.ticket_column}` IS NOT NULL")
    selections = select_ranks(
        candidates_df,
        spec.ticket_column,
        list(populations.values()),
        lambda size: [spec.quota(size)],
    )
    return {
        stratum: values_by_rank.get(spec.quota(size))
        for stratum, (size, values_by_rank) in zip(populations, selections)
        if size
    }


def _quartile_ranks(size: int) -> set[int]:
    positions = [1 + (size - 1) * quartile for quartile in _QUARTILES]
    return {1, *map(math.floor, positions), *map(math.ceil, positions)}


def _estimate_cutoff_bounds(spec: SampleSpec, stratum_size: int) -> tuple[float, float]:
    """Estimate cutoff bounds five standard errors around the fraction, since keys are uniform."""
    size = max(stratum_size, 1)
    margin = 5 * math.sqrt(spec.fraction * (1 - spec.fraction) / size) + 20 / size
    return spec.fraction - margin, spec.fraction + margin


def _break_cutoff_ties(
    tied_df: DataFrame, spec: SampleSpec, remaining_quota: int
) -> DataFrame:
    """Fill a stratum's remaining quota from the rows tied at its cutoff key.

    The rows may include a huge number of duplicates, so they are counted, sorted and re-expanded.
    """
    counts_df = tied_df.groupBy(*tied_df.columns).agg(F.count("*").alias("_copies"))
    order_by = [rating_digest(spec.seed), "rating", *tied_df.columns]
    cumulative_df = with_running_total(counts_df, order_by, "_copies", "_last")
    ranked_df = explode_range(cumulative_df, "_last - _copies + 1", "_last", "_place")
    return materialize(
        ranked_df.select(
            *tied_df.columns, (F.col("_place") <= remaining_quota).alias("drawn")
        )
    )
