"""Ordering operators: top rows per group, arg-max rows, and gap-free global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper bits and the row's place
# within its partition in the lower 33 bits.
_LOCAL_BITS = 33


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Spark plans the filter on row_number as a per-partition group limit before the shuffle, so
    only up to n rows per group and map task travel."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def arg_max_row(df: DataFrame, by: Sequence[str], key: Column, fields: Sequence[str],
                name: str = "best") -> DataFrame:
    """Per group, the fields of the row with the largest ``key`` (a struct for tie-breaks).

    An aggregate, not a window: partial aggregation keeps one candidate per group and map task."""
    return df.groupBy(*by).agg(F.max_by(F.struct(*fields), key).alias(name))


def global_positions(spark: SparkSession, df: DataFrame, order: Sequence[Column],
                     num_partitions: int | None = None,
                     position_name: str = "position") -> DataFrame:
    """Sort ``df`` globally and number its rows 1..N in that order, without a single-task window.

    Rows are range-partitioned and sorted within partitions, tagged with their place in the
    partition, and checkpointed to the shared checkpoint folder so the tagging is fixed. Only one
    count per partition reaches the driver; each row's position is its partition's offset plus
    its place. The result keeps the sorted partitioning, so writing it gives files whose name
    order is the global order."""
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part_of = F.shiftright("_tag", _LOCAL_BITS)
    counts = dict(tagged.groupBy(part_of.alias("p")).count().collect())
    offsets = [0]
    for p in range(max(counts, default=0)):
        offsets.append(offsets[-1] + counts.get(p, 0))
    # One array literal, indexed by partition: a lookup costs the same for any number of them.
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), (part_of + 1).cast("int"))
    local = F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return tagged.withColumn(position_name, offset + local + 1).drop("_tag")
