"""Give memory back between tasks: Python workers live on, and idle ones would keep what they freed."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy_batches(run):
    """``run`` for ``mapInArrow``; a task that ends gives its memory back."""

    def tidied(batches):
        yield from run(batches)
        give_back()

    return tidied


def tidy_group(run):
    """``run`` for ``applyInArrow``; each group gives its memory back."""

    def tidied(table: pa.Table) -> pa.Table:
        result = run(table)
        give_back()
        return result

    return tidied
