"""Tune regularization penalties by their error on the held-out (``drawn``) ratings."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelfit.functions.numeric import SCORE_DECIMALS
from reelfit.models.additive import FULL, YEAR_PENALTY, Penalties
from reelfit.models.grid import Folds, compute_holdout_errors
from reelfit.models.two_stage import with_holdout_fold
from reelfit.models.validation import HeldOutError
from reelfit.runtime.scratch import scratch_scope

MAX_PENALTY = 10_000.0

# Convergence threshold: smaller improvements in test RMSE do not justify another iteration.
SEARCH_TOLERANCE = 9e-6


def penalty_grid(first: float, last: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced penalties from ``first`` to ``last``, inclusive."""
    n_steps = round((last - first) / step)
    return tuple(
        round(float(first + index * step), SCORE_DECIMALS)
        for index in range(n_steps + 1)
    )


# Default grids for the penalty sweeps.
SHARED_GRID = penalty_grid(0, 10, 0.1)
GENRE_GRID = penalty_grid(33, 37, 0.5)
YEAR_GRID = penalty_grid(0, 5000, 50)


def compute_error_curve(
    flagged: DataFrame,
    candidates: Iterable[Penalties],
    film_traits: DataFrame | None = None,
) -> dict[Penalties, float]:
    """Return each candidate's test RMSE, in order, or an empty dict if there are no test rows."""
    errors = compute_holdout_errors(flagged, candidates, film_traits)
    return {
        candidate: error.rmse for candidate, error in errors.items() if error.n_eval
    }


def select_best_penalties(curve: Mapping[Penalties, float]) -> Penalties | None:
    """Return the candidate with the lowest error, taking the first in case of a tie."""
    return min(
        curve,
        key=lambda candidate: round(curve[candidate], SCORE_DECIMALS),
        default=None,
    )


class GridSearchResult(NamedTuple):
    """Evaluated candidates and their errors; empty if there are no test rows."""

    settings: list[Penalties]
    errors: list[HeldOutError]
    best_id: int | None

    @property
    def best(self) -> Penalties:
        return self.settings[self.best_id]


def run_grid_search(
    flagged: DataFrame,
    candidates: Sequence[Penalties],
    film_traits: DataFrame | None = None,
) -> GridSearchResult:
    """Evaluate every candidate and select the first one with the lowest error."""
    return _build_search_result(
        candidates, compute_holdout_errors(flagged, candidates, film_traits)
    )


def _build_search_result(
    candidates: Sequence[Penalties], errors: Mapping[Penalties, HeldOutError]
) -> GridSearchResult:
    evaluated = [candidate for candidate in candidates if errors[candidate].n_eval]
    best = select_best_penalties(
        {candidate: errors[candidate].rmse for candidate in evaluated}
    )
    return GridSearchResult(
        evaluated,
        list(map(errors.get, evaluated)),
        evaluated.index(best) if evaluated else None,
    )


def build_shared_candidates(grid: Sequence[float]) -> list[Penalties]:
    """Build one candidate per penalty, shared by the movie and user stages."""
    return [Penalties(float(penalty), float(penalty)) for penalty in grid]


def build_genre_candidates(base: Penalties, grid: Sequence[float]) -> list[Penalties]:
    """Build one full-model candidate per genre penalty, with movie and user values of ``base``."""
    return [replace(base, year=YEAR_PENALTY, genres=float(penalty)) for penalty in grid]


@scratch_scope()
def tune_in_turn(
    flagged: DataFrame,
    shared_grid: Sequence[float] = SHARED_GRID,
    genre_grid: Sequence[float] = GENRE_GRID,
    film_traits: DataFrame | None = None,
) -> dict[str, GridSearchResult]:
    """Run the ``shared`` sweep, then the ``genre`` sweep using the best shared penalty.

    Returns an empty dict if there are no test rows.
    """
    folds = Folds(with_holdout_fold(flagged), 1, film_traits)
    candidates = build_shared_candidates(shared_grid)
    shared = _build_search_result(candidates, folds.errors(candidates)[0])
    if not shared.settings:
        return {}
    candidates = build_genre_candidates(shared.best, genre_grid)
    return {
        "shared": shared,
        "genre": _build_search_result(candidates, folds.errors(candidates)[0]),
    }


@scratch_scope()
def search_penalties(
    flagged: DataFrame,
    film_traits: DataFrame | None = None,
    start: Penalties = FULL,
    tolerance: float = SEARCH_TOLERANCE,
) -> tuple[Penalties, dict[Penalties, float]]:
    """Run a local search over the penalties, beginning at ``start``.

    Stops when halving or doubling any single penalty lowers the error by at most ``tolerance``.
    Each iteration evaluates all neighbouring combinations in one set of passes. Year and genre
    penalties need no extra pass over the ratings, so their whole range is searched.
    The ratings are aggregated per movie and shuffled only once for the entire search.
    Returns the selected penalties and the errors of all evaluated candidates.
    """
    folds = Folds(with_holdout_fold(flagged), 1, film_traits)
    current, curve = start, {}
    while not _is_local_minimum(current, curve, tolerance):
        local_grid = product(
            (current.movie, *_neighbouring_penalties(current.movie)),
            (current.user, *_neighbouring_penalties(current.user)),
            _candidate_penalties(current.year),
            _candidate_penalties(current.genres),
        )
        [errors] = folds.errors(Penalties(*values) for values in local_grid)
        curve |= {
            candidate: error.rmse for candidate, error in errors.items() if error.n_eval
        }
        if not curve:
            break
        if not _is_local_minimum(current, curve, tolerance):
            current = select_best_penalties(curve)
    return current, curve


def _is_local_minimum(
    candidate: Penalties, curve: Mapping[Penalties, float], tolerance: float
) -> bool:
    neighbours = [
        replace(candidate, **{stage: new_penalty})
        for stage, penalty in asdict(candidate).items()
        for new_penalty in _neighbouring_penalties(penalty)
    ]
    return all(
        neighbour in curve and curve[neighbour] >= curve[candidate] - tolerance
        for neighbour in neighbours
    )


def _neighbouring_penalties(penalty: float) -> tuple[float, float]:
    """Return the next lower and higher penalty. Adding one avoids getting stuck at zero."""
    return penalty / 2, min(2 * penalty + 1, MAX_PENALTY)


def _candidate_penalties(penalty: float) -> Sequence[float]:
    coarse_grid = (0.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0, MAX_PENALTY)
    return list(
        dict.fromkeys((penalty, *_neighbouring_penalties(penalty), *coarse_grid))
    )
