"""In-memory reference implementations used to verify the distributed computations."""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd


def stratified_draw(rows: list[tuple], fraction: str, seed: int) -> list[tuple]:
    """Sample ``(user_id, movie_id, rating, ts, ...)`` rows in hash order per rating quartile."""
    ratings = [row[2] for row in rows]
    quartiles = {q for q in np.percentile(ratings, [25, 50, 75]) if q > min(ratings)}
    strata = defaultdict(list)
    for row in rows:
        strata[sum(q < row[2] for q in quartiles)].append(row)

    def sort_key(row: tuple) -> tuple:
        hash_input = f"{seed}:{row[0]}:{row[1]}:{'' if row[3] is None else row[3]}"
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2], *row[4:]

    return [
        row
        for stratum in strata.values()
        for row in sorted(stratum, key=sort_key)[
            : math.ceil(len(stratum) * Fraction(fraction))
        ]
    ]


def compute_sweep_errors(
    train: pd.DataFrame,
    test: pd.DataFrame,
    penalties: dict[str, float],
    sweeps: int = 1,
) -> list[tuple[float, float]]:
    """Return train and test RMSE per sweep, given each stage's key column and penalty."""
    train, test = (
        df.fillna({"year": "<null>", "genres": "<null>"}) for df in (train, test)
    )
    global_mean = train.rating.mean()
    effects = {key: {} for key in penalties}

    def compute_residuals(df: pd.DataFrame, exclude: str | None = None) -> pd.Series:
        terms = (
            df[key].map(lookup).fillna(0)
            for key, lookup in effects.items()
            if key != exclude
        )
        return df.rating - global_mean - sum(terms)

    errors = []
    for _ in range(sweeps):
        for key, penalty in penalties.items():
            groups = compute_residuals(train, exclude=key).groupby(train[key])
            effects[key] = (groups.sum() / (groups.count() + penalty)).to_dict()
        errors.append(
            (
                root_mean_square(compute_residuals(train)),
                root_mean_square(compute_residuals(test)),
            )
        )
    return errors


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def find_connected_components(
    edges: list[tuple[int, int]],
) -> set[tuple[int, int, int, int]]:
    """Return ``(min_user_id, n_users, n_movies, n_edges)`` per component, using union-find."""
    parent = {}

    def find_root(node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for user, movie in edges:
        parent[find_root(("user", user))] = find_root(("film", movie))
    edges_by_root = defaultdict(list)
    for user, movie in edges:
        edges_by_root[find_root(("user", user))].append((user, movie))
    components = [tuple(zip(*group)) for group in edges_by_root.values()]
    return {
        (min(users), len(set(users)), len(set(movies)), len(users))
        for users, movies in components
    }
