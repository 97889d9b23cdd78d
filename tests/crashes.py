"""Fault injection that simulates a node failure at commit time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from carestrata.sources.store import PendingVersion


@contextmanager
def crash_at_commit(
    when: Callable[[PendingVersion], bool] = lambda draft: True, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before (or `after`) the first commit whose draft matches `when`; assert the block raises."""
    original_commit = PendingVersion.commit

    def failing_commit(draft: PendingVersion, *args: object, **kwargs: object):
        if not when(draft):
            return original_commit(draft, *args, **kwargs)
        if after:
            original_commit(draft, *args, **kwargs)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(PendingVersion, "commit", failing_commit)
        yield
