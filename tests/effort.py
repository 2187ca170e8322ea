"""Machine-independent profiling of Python code using function call counts."""

import cProfile
from collections.abc import Callable


def count_function_calls[T](action: Callable[[], T]) -> tuple[T, int]:
    """Run the action and return its result and the total number of function calls."""
    profiler = cProfile.Profile()
    result = profiler.runcall(action)
    return result, sum(entry.callcount for entry in profiler.getstats())
