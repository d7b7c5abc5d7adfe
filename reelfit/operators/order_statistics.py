"""Exact order statistics (n-th smallest values) without sorting.

Each pass aggregates the values into a histogram with a fixed number of bins. If the bin containing
a target rank has a single distinct value, that value is the result; otherwise the next pass
subdivides the bin. Only bin counts are shuffled and collected, never rows.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelfit.functions.numeric import sql_double

BINS_PER_PASS = 1 << 16


class Population(NamedTuple):
    """The rows matching a SQL condition, with initial search bounds for the target values.

    Inaccurate ``low`` and ``high`` bounds cost an extra pass but do not affect the result. The rows
    may be only the lowest values of a population of known ``size``; ranks beyond them are omitted.
    """

    condition: str
    low: float
    high: float
    size: int | None = None


class RankedValue(NamedTuple):
    """A value with the counts of rows below it and equal to it."""

    value: float
    n_below: int
    n_equal: int


class Selection(NamedTuple):
    """A population's size and its values at the target ranks."""

    size: int
    at_rank: dict[int, RankedValue]


class _RankSearch(NamedTuple):
    within: Population
    n_below: int
    ranks: Iterable[int]
    found: dict[int, RankedValue]


def select_ranks(
    df: DataFrame,
    column: str,
    populations: Sequence[Population],
    get_ranks: Callable[[int], Iterable[int]],
    n_cells: int = BINS_PER_PASS,
) -> list[Selection]:
    """Find values of a finite double column by rank, in each of several disjoint populations.

    ``get_ranks`` maps the size of a non-empty population to its 1-based target ranks.
    """
    histograms = _compute_histograms(df, column, populations, n_cells)
    selections, searches = [], []
    for population, bins in zip(populations, histograms):
        n_rows = sum(bin_stats.n for bin_stats in bins)
        size, found = population.size or n_rows, {}
        ranks = [rank for rank in get_ranks(size) if rank <= n_rows] if n_rows else []
        selections.append(Selection(size, found))
        searches.append(_RankSearch(population, 0, ranks, found))
    while searches := [
        refined_search
        for search, bins in zip(searches, histograms)
        for refined_search in _refine_search(search, bins, column)
    ]:
        histograms = _compute_histograms(
            df, column, [search.within for search in searches], n_cells
        )
    return selections


def _refine_search(
    search: _RankSearch, bins: list[Row], column: str
) -> list[_RankSearch]:
    """Record the ranks resolved by ``bins`` and return narrower searches for the rest."""
    cumulative_counts = list(
        accumulate((bin_stats.n for bin_stats in bins), initial=search.n_below)
    )
    ranks_by_bin = defaultdict(list)
    for rank in search.ranks:
        ranks_by_bin[bisect_left(cumulative_counts, rank) - 1].append(rank)

    refined_searches = []
    for index, ranks in ranks_by_bin.items():
        bin_stats = bins[index]
        if bin_stats.low == bin_stats.high:
            search.found.update(
                dict.fromkeys(
                    ranks,
                    RankedValue(bin_stats.low, cumulative_counts[index], bin_stats.n),
                )
            )
        else:
            in_bin = f"`{column}` BETWEEN {sql_double(bin_stats.low)} AND {sql_double(bin_stats.high)}"
            population = Population(
                f"({search.within.condition}) AND {in_bin}",
                bin_stats.low,
                bin_stats.high,
            )
            refined_searches.append(
                _RankSearch(population, cumulative_counts[index], ranks, search.found)
            )
    return refined_searches


def _compute_histograms(
    df: DataFrame, column: str, populations: Sequence[Population], n_cells: int
) -> list[list[Row]]:
    """Return each population's non-empty bins in order, including underflow and overflow bins."""
    population_cases, position_cases = [], []
    for index, (condition, low, high, _) in enumerate(populations):
        population_cases.append(f"WHEN {condition} THEN {index}")
        position_sql = f"(`{column}` - {sql_double(low)}) / {sql_double(high - low)}"
        position_cases.append(f"WHEN {index} THEN {position_sql}")
    scaled_sql = f"CASE population {' '.join(position_cases)} END * {n_cells}"
    bins = (
        df.selectExpr(
            f"CASE {' '.join(population_cases)} END AS population", f"`{column}`"
        )
        .where("population IS NOT NULL")
        .groupBy(
            "population",
            F.expr(f"floor(least(greatest({scaled_sql}, -1), {n_cells})) AS cell"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        )
        .collect()
    )
    histograms = [[] for _ in populations]
    for bin_stats in sorted(bins):
        histograms[bin_stats.population].append(bin_stats)
    return histograms
