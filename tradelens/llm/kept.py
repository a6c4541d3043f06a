"""A large object that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict[tuple, object] = {}


def kept[S: Hashable, T](make: Callable[[S], T], source: S) -> T:
    """``make(source)``, made once in each Python worker.  Only the newest such object is kept."""
    if (make, source) not in _kept:
        release()
        _kept[make, source] = make(source)
    return _kept[make, source]


def release() -> None:
    """Give back what is kept.  Spark uses its workers again for other steps, which need the room."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
