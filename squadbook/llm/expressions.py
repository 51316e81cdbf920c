"""Array expressions for the operators that use only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine(*window)`` to each sliding window of ``width`` array elements.

    A shorter array produces one null-padded window. An empty array produces none.
    """

    def map_windows(array: Column) -> Column:
        def combine_window(first: Column, index: Column) -> Column:
            return combine(
                first, *(F.get(array, index + offset) for offset in range(1, width))
            )

        return F.slice(
            F.transform(array, combine_window),
            1,
            F.greatest(F.size(array) - width + 1, F.lit(1)),
        )

    return let(items, map_windows)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log n stride-doubling passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(exponents, array.cast("array<int>"), scan_step)

    return let(numbers, scan)
