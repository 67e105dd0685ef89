"""Measure a function's peak memory usage across Python, NumPy and Arrow."""

import sys
import tracemalloc
from collections.abc import Callable

import pyarrow as pa


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated by ``func``, sampling Arrow at every call and return."""
    arrow_baseline = arrow_peak = pa.total_allocated_bytes()

    def update_arrow_peak(*_) -> None:
        nonlocal arrow_peak
        arrow_peak = max(arrow_peak, pa.total_allocated_bytes())

    tracemalloc.start()
    sys.setprofile(update_arrow_peak)
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + arrow_peak - arrow_baseline
    finally:
        sys.setprofile(None)
        tracemalloc.stop()
