"""Inject a failure just before a commit to test a job's leftover state and crash recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from curbcast.sources.folders import Folder


@contextmanager
def stopped_before_commit(number: int = 1) -> Iterator[None]:
    """Fail the `number`-th commit (table version written but not yet visible) and assert that the block raises."""
    original_create_text = Folder.create_text
    allowed_commits = iter(range(number - 1))

    def commit_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(allowed_commits, None) is None:
            raise OSError("stopped for the test")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", commit_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
