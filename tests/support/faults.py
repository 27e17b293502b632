"""Fault injection helpers that simulate a job crashing at a chosen point."""

from contextlib import contextmanager
from pathlib import Path

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner, name, *, when=lambda *_: True, afterwards=False):
    """Inject a failure into ``owner.name`` and assert that the block raises it.

    Only calls whose positional arguments satisfy ``when`` fail. If ``afterwards`` is true,
    the original call completes before the failure is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def uncommit_last_batch(checkpoint_path):
    """Delete a stream's latest commit file to simulate a crash just before the batch commits."""
    commit_file = max(
        Path(checkpoint_path, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
