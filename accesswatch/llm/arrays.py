"""Array helpers for per-document processing that use only built-in functions, with no explode or shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark doesn't eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of an array of n longs, starting with the initial value 0.

    Appending to an array copies it, so the result is built in chunks of about sqrt(n) elements.
    """

    def append_next(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def append_chunk(acc: Column, chunk: Column) -> Column:
        scanned = aggregate(chunk, F.slice(acc, -1, 1), append_next)
        return concat(acc, F.slice(scanned, 2, size(chunk)))

    def scan(items: Column) -> Column:
        chunk_size = sqrt(size(items)).cast("int") + 1
        chunks = transform(
            sequence(lit(0), size(items), chunk_size),
            lambda start: F.slice(items, start + 1, chunk_size),
        )
        return aggregate(chunks, array(lit(0)).cast("array<long>"), append_chunk)

    return let(values, scan)
