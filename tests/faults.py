"""Fault injection helpers for crashing a job at a chosen step."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hazemill.errors import DataError


class SimulatedCrash(DataError):
    """Simulates the process being killed. Subclasses ``DataError`` so that no job retries it."""


@contextmanager
def stopping(owner, name: str, call: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after a function's nth call, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, crash_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
