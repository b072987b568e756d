"""Fault injection for simulating a job crash at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from farelake.sources.filesystem import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(
    table: str, *, commit: int = 1, after: bool = False, raises: type = SimulatedCrash
) -> Iterator[pytest.ExceptionInfo]:
    """Inject a crash just before the given commit to `table`, or just after it if `after` is set.

    The wrapped block must reach that commit and raise an exception of type `raises`.
    """
    original_publish = Folder.publish
    commit_counter = count(1)

    def publish_with_fault(folder: Folder, name: str, content: bytes) -> None:
        should_crash = (
            folder.path.endswith(f"/{table}") and next(commit_counter) == commit
        )
        if after or not should_crash:
            original_publish(folder, name, content)
        if should_crash:
            raise SimulatedCrash(table)

    with patch.object(Folder, "publish", publish_with_fault), pytest.raises(
        raises
    ) as exc_info:
        yield exc_info
    assert next(commit_counter) > commit, f"the job failed before it came to {table}"
