"""Run a job: ``python -m reelfit --help``."""

from reelfit.cli import main

main()
