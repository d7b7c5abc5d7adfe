"""Test that the CLI discovers jobs and forwards their options."""

import pytest

from reelfit.cli import discover_jobs, parse_job_options, main
from reelfit.models.additive import Penalties
from reelfit.operators.sampling import SampleSpec
from reelfit.plans.sets import Splits
from reelfit.sources.store import Store


def test_options_override_top_level_and_nested_fields():
    assignments = [
        "user_id=7",
        "test_draw.seed=3",
        "penalties.year=null",
        "penalties.genres=20",
    ]
    assert parse_job_options(discover_jobs()["rating_study"], assignments) == {
        "user_id": 7,
        "test_draw": SampleSpec(0.2, 3),
        "penalties": Penalties(4.9, 4.9, None, 20),
    }
    nested_assignments = ["splits.test_draw.seed=3", "splits.stored_in=/sets"]
    options = parse_job_options(
        discover_jobs()["model_leaderboard"], nested_assignments
    )
    assert options == {
        "splits": Splits(test_draw=SampleSpec(0.2, 3), stored_in="/sets")
    }


@pytest.mark.parametrize(
    "assignment", ["colour=red", "penalties.movie=-1", "user_id.x=1"]
)
def test_invalid_option_exits_with_usage_error(assignment):
    with pytest.raises(SystemExit, match="2"):
        main(["rating_study", "--data", "unused", "--set", assignment])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_results_are_printed_and_published(spark, odd_dir, tmp_path, capsys):
    path_args = ["--data", odd_dir, "--output", str(tmp_path)]
    main(["established_users", *path_args, "--set", "min_ratings=500"])
    main(["movie_effect_summary", *path_args])
    store = Store(spark, str(tmp_path))
    assert [row.user_id for row in store.read("established_users").collect()] == [7]
    assert store.has("movie_effect_summary") and "sd_effect" in capsys.readouterr().out
