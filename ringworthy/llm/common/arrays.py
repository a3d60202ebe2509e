"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element in a lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_indexes(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes where ``predicate(element, index)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(predicate(value, i), i))
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        zero = F.lit(0)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), zero)
        )

    def scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return let(values, scan)


def split_into_runs(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays wherever ``is_boundary(previous, current)`` is true."""

    def split(array: Column) -> Column:
        def slice_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(array))
                return F.slice(array, start + 1, end - start)

            return F.transform(starts, slice_run)

        def is_run_start(value: Column, i: Column) -> Column:
            return (i == 0) | is_boundary(F.get(array, i - 1), value)

        return let(find_indexes(array, is_run_start), slice_runs)

    return let(values, split)
