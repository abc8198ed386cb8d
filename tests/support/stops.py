"""Fault injection that simulates a cluster failure at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from guildhall.storage.commits import Commit, CommitFolder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_write(
    table_name: str, number: int = 1, completed: bool = False
) -> Iterator[None]:
    """Fail the table's commit ``number`` once its files are written; expect the block to raise.

    With ``completed``, the commit becomes visible but the job fails before acknowledging it.
    """
    original_finish = CommitFolder.finish

    def finish_or_fail(folder: CommitFolder, commit: Commit) -> None:
        should_fail = folder.path.endswith(f"/{table_name}") and commit.number == number
        if completed or not should_fail:
            original_finish(folder, commit)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(CommitFolder, "finish", finish_or_fail):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield
