"""Array column helpers that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per reference in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles at each step, which keeps it efficient on long arrays."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, step
        ),
    )


def remove_positions(values: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions."""

    def select_remaining(arr: Column) -> Column:
        return F.transform(
            F.array_except(F.transform(arr, lambda _, i: i), positions),
            lambda i: arr[i],
        )

    return let(values, select_remaining)
