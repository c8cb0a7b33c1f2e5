"""Memory of Python worker processes, which Spark keeps for later tasks and steps."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")
_kept: dict[tuple, object] = {}


def release() -> None:
    """Drop what earlier steps keep in this process and give free memory back to the system."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def begin_task() -> None:
    """Start a task of a step that keeps nothing: what other steps keep in this process goes."""
    if _kept:
        release()


def keep(make: Callable[..., Kept], *arguments: str | int) -> Kept:
    """``make(*arguments)``, kept for later tasks of the same step; what another step kept is dropped first."""
    name = (make.__module__, make.__qualname__, *arguments)
    if name not in _kept:
        release()
        _kept[name] = make(*arguments)
    return _kept[name]
