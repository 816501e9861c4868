"""Memory of Python workers, which live on between tasks and jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system; allocators keep it otherwise, hundreds of megabytes a worker."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_parts(batches: Iterator[pa.Array], rows: int, convert: Callable[[list], pa.Array]) -> Iterator[pa.Array]:
    """``convert`` applied to ``rows`` values at a time, each result passed on by itself.

    No batch stays while the next one is read, and what it took is given back.
    """
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield convert(batch.slice(i, rows).to_pylist())
        del batch
        give_back()
