"""Let bindings and binary search as Spark SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it for each use in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def binary_search_first(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first integer in ``[0, upper_bound)`` satisfying a monotonic predicate, or ``upper_bound`` if none."""

    def make_bounds(low: Column, high: Column) -> Column:
        return F.struct(
            low.cast("bigint").alias("low"), high.cast("bigint").alias("high")
        )

    def bisect(bounds: Column, _: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        mid = F.shiftright(low + high, 1)
        next_bounds = F.when(predicate(mid), make_bounds(low, mid)).otherwise(
            make_bounds(mid + 1, high)
        )
        return F.when(low < high, next_bounds).otherwise(bounds)

    iterations = F.sequence(F.lit(0), F.ceil(F.log2(upper_bound + 1)))
    return F.aggregate(
        iterations,
        make_bounds(F.lit(0), upper_bound),
        bisect,
        lambda bounds: bounds["low"],
    )
