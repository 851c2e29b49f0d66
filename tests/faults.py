"""Fault injection helpers that fail a run at a chosen table write."""

from contextlib import contextmanager
from unittest.mock import patch

from plantlake.folders import FileSystems


class InjectedFailure(Exception):
    """Simulates any failure that aborts a run."""


@contextmanager
def stop_before_writing(spec, after=0):
    """Allow ``after`` writes to the table, then fail just before the next commit is published."""
    original_publish = FileSystems.publish
    allowed_commits = []

    def publish_or_fail(file_systems, temp_path, destination):
        if f"/{spec.name}.commits/" in destination:
            if len(allowed_commits) >= after:
                raise InjectedFailure(spec.name)
            allowed_commits.append(destination)
        return original_publish(file_systems, temp_path, destination)

    with patch.object(FileSystems, "publish", publish_or_fail):
        yield
