"""Column expression helpers that avoid quadratic evaluation time on long arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value only once even if it is used in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value only once."""
    names = [f"value_{i}" for i in range(len(values))]
    values_struct = F.struct(*(value.alias(name) for value, name in zip(values, names)))
    return let(values_struct, lambda bound: body(*(bound[name] for name in names)))


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in log2(size) passes."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def get_steps(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return let(values, lambda array: F.aggregate(get_steps(array), array, apply_step))
