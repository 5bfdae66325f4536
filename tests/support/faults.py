"""Fault injection for failing a job at a specific method call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: type, method: str, call: int) -> Iterator[None]:
    """Inject an error on call number ``call`` (1-based) of ``owner.method`` and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
