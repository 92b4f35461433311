"""Array and map helpers whose semantics differ from the plain built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prepend(arr, value) -> Column:
    """``value`` added to the front of an array."""
    return F.array_prepend(_col(arr), value)


def step_range(start, stop, step=1) -> Column:
    """Integers from ``start`` up to ``stop`` with the end excluded, ``step`` apart (positive);
    an empty array when ``stop <= start`` (plain ``sequence`` includes its end and raises on an
    empty range)."""
    start, stop, step = (x if isinstance(x, Column) else F.lit(x) for x in (start, stop, step))
    return F.when(stop > start, F.sequence(start.cast("bigint"), (stop - 1).cast("bigint"),
                                           step.cast("bigint"))) \
        .otherwise(F.array().cast("array<bigint>"))


def map_put(m, key, value) -> Column:
    """A map with ``key`` set to ``value``, replacing an existing entry (``map_concat`` alone
    raises on a duplicate key)."""
    key = key if isinstance(key, Column) else F.lit(key)
    value = value if isinstance(value, Column) else F.lit(value)
    kept = F.map_filter(_col(m), lambda k, v: k != key)
    return F.map_concat(kept, F.create_map(key, value))


def sorted_keys(m) -> Column:
    """The keys of a map in ascending order."""
    return F.array_sort(F.map_keys(_col(m)))
