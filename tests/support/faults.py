"""Fault injection for interrupting a job at a specific step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch `owner.name` to fail on call number `call` (1-based), and assert that the block raises.

    If `after` is true, the original function runs before the failure is raised.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
