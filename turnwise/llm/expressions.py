"""Column expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it inside an array function."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array; 0 must be the identity of ``combine``.

    Uses a Hillis-Steele scan, which doubles the stride on each pass. Appending one element at a
    time would instead copy the result array once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(total: Column, index: Column) -> Column:
            previous = get(acc, index - F.pow(2, step).cast("int"))
            return combine(total, coalesce(previous, lit(0)))

        return transform(acc, combine_with_previous)

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)
