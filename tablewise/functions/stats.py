"""Guarded statistics and repeatable keyed sampling as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_corr(a, b) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when fewer than two such rows or either side is constant (plain ``corr`` raises on a
    constant column under ANSI mode)."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_pop(x, y), sx * sy))


def share(numerator, denominator) -> Column:
    """numerator / denominator in double precision, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def keyed_uniform(key, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and ``key``.

    It is the first 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit integer over 2^32,
    so the value of a row never depends on partitioning, row order or the run."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2 ** 32))


def keyed_split_label(u, train_share: float) -> Column:
    return F.when(_col(u) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
