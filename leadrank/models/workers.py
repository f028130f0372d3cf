"""Python worker tuning for many short NumPy tasks."""

import gc
import sys
from functools import cache

import numpy as np

RETAINED_MEMORY_BYTES = 30 << 20


def tune_worker() -> None:
    """Reduce garbage collection and allocation overhead, which can dominate short tasks.

    Workers collect garbage after each task, traversing all loaded modules unless they are frozen.
    The C allocator also returns freed memory to the OS, causing page faults for the next array,
    unless a much larger array has already been allocated and freed.
    """
    _apply_worker_tuning(len(sys.modules))


@cache
def _apply_worker_tuning(modules: int) -> None:
    """Apply the tuning once per loaded module count; ``modules`` is only the cache key."""
    gc.collect()
    gc.freeze()
    np.empty(RETAINED_MEMORY_BYTES, np.uint8)
