"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` with `value` evaluated once, which Spark does not guarantee inside array functions."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running sums, or running maxima, of an array of non-negative numbers.

    Each pass doubles the stride (a Hillis-Steele scan), so n values take O(n log n) steps. Appending
    one element at a time would copy the array n times.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    # Append a null and slice it off to make the elements nullable, matching the type that each pass returns.
    return let(
        values, lambda arr: scan(F.slice(array_append(arr, get(arr, -1)), 1, size(arr)))
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bisect_bounds(value: Column, bounds: Sequence, element_type: str) -> Column:
    """Count how many of the ascending `bounds` are less than `value`, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    steps = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
