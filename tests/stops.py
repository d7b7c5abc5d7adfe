"""Fault injection at a chosen commit, for testing recovery when a job is rerun."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from reelfit.sources.store import Store


@contextmanager
def stop_at(dataset: str, committed: bool = False) -> Iterator[None]:
    """Inject a failure after ``dataset`` is written and assert that the block raises it.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_new_version = Store.new_version

    @contextmanager
    def failing_new_version(store, name, number=None):
        with original_new_version(store, name, number) as version_dir:
            yield version_dir
            if name == dataset and not committed:
                raise InterruptedError("stopped by the test")
        if name == dataset:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "new_version", failing_new_version)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
