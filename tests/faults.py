"""Fault injection helpers that simulate crashes."""

from __future__ import annotations

import itertools
from unittest import mock

from ridegap import filesystem


class Stopped(Exception):
    """Raised to simulate a job crash."""


def inject_commit_failure(commit_number: int, after: bool = False):
    """Return a context manager that crashes a job just before, or just ``after``, it publishes its n-th marker file."""
    original_publish = filesystem.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(*args):
        should_fail = next(commit_counter) == commit_number
        if after or not should_fail:
            original_publish(*args)
        if should_fail:
            raise Stopped

    return mock.patch.object(filesystem, "publish_text", publish_or_fail)
