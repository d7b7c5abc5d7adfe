"""Jobs that update persisted tables are idempotent and recover from interrupted runs."""

import pytest

from reelfit.plans import fitting, ingest
from reelfit.plans.fitting_sql import EFFECT_CHANGES
from reelfit.plans.ingest_sql import MERGED_CATALOG, MERGED_LATEST_RATINGS
from reelfit.sources.store import Store
from tests import sample_data
from tests.compare import assert_same_rows, query
from tests.stops import stop_at

# Job -> (reference SQL, dataset at which to interrupt, whether that dataset is committed first).
JOBS = {
    ingest.merge_movie_catalog: (MERGED_CATALOG, "catalog/changes", False),
    ingest.merge_latest_ratings: (
        MERGED_LATEST_RATINGS,
        "current_ratings/snapshots",
        False,
    ),
    fitting.refit_with_new_ratings: (EFFECT_CHANGES, "regularized_model", True),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_interrupted_job_reruns_idempotently(spark, odd_dir, tmp_path, job):
    sql, dataset, committed = JOBS[job]
    with stop_at(dataset, committed):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, str(tmp_path)), query(odd_dir, sql))


def test_merges_quarantine_invalid_lines(spark, tmp_path):
    tables = {
        "ratings": [(1, 1, 3.0, 5)],
        "movies": [(1, "One", "A")],
        "rating_lines": [
            (1, "a.dat", "1::1::4::9"),
            (2, "a.dat", "1::2::9::9"),
            (3, "b.dat", ""),
        ],
        "movie_lines": [(1, "2::Two::B"), (2, "two::Two::B")],
    }
    for name, rows in tables.items():
        sample_data.write_table(tmp_path / f"{name}.parquet", name, rows)
    io_dirs = str(tmp_path), str(tmp_path / "out")
    ingest.merge_movie_catalog(spark, *io_dirs)
    ingest.merge_latest_ratings(spark, *io_dirs)
    store = Store(spark, io_dirs[1])
    assert store.read("catalog_quarantine").collect() == [(2, "two::Two::B", "bad_id")]
    assert sorted(store.read("current_ratings_quarantine").collect()) == [
        (2, "a.dat", "1::2::9::9", "off_scale"),
        (3, "b.dat", "", "blank"),
    ]
