"""Fault injection for streaming recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from faultlens.sinks.table import Table


@contextmanager
def crash_after_write(
    nth: int = 1, owner: type = Table, method: str = "append"
) -> Iterator[None]:
    """Fail the enclosed job after its ``nth`` write but before the batch commits, so a restart retries the batch."""
    original_write = getattr(owner, method)
    write_counter = count(1)

    def write_then_crash(*args):
        result = original_write(*args)
        if next(write_counter) == nth:
            raise OSError("crashed after the write")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed after the write"
    ):
        patch.setattr(owner, method, write_then_crash)
        yield
