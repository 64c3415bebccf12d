"""Array expressions that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial 0 followed by the cumulative results of `combine` over the integer array `values`.

    Appending to an array copies it, so the values are processed in chunks of about sqrt(n) elements.
    This avoids quadratic cost for texts with very many matches.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1

        def append_chunk(acc: Column, start: Column) -> Column:
            chunk_scan = F.aggregate(
                F.slice(array, start, chunk_size),
                F.array(F.element_at(acc, -1)),
                append_value,
            )
            return F.concat(acc, F.slice(chunk_scan, 2, chunk_size))

        return F.aggregate(
            F.sequence(F.lit(1), F.size(array) + 1, chunk_size),
            F.array(F.lit(0)),
            append_chunk,
        )

    return let(values, scan)
