"""``python -m reelfit.llm JOB --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

from reelfit.cli import discover_jobs, main
from reelfit.llm import jobs

JOBS = {
    name: job
    for name, job in discover_jobs([jobs]).items()
    if job.__module__ == jobs.__name__
}

if __name__ == "__main__":
    main(jobs=JOBS)
