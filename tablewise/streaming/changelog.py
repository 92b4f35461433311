"""An idempotent changelog sink for streaming results, and the current view of it.

Each micro-batch writes its updated rows to a folder of its own, in overwrite mode. When a batch is
retried after a failure it rewrites the same folder, so the table never holds a batch twice. The
current result is, per key, the row of the latest batch.

A log of keyed results stays small however long its job runs: every ``SNAPSHOT_EVERY`` batches the
current rows are written as a snapshot. Two snapshot folders take turns, and so do twice
``SNAPSHOT_EVERY`` batch folders, so old rows are only overwritten once a finished snapshot holds
what still counts of them. A job that stops at any point loses nothing.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType


SNAPSHOT_EVERY = 16


def changelog_writer(path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None,
                     keys: Sequence[str] | None = None, every: int = SNAPSHOT_EVERY
                     ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch (optionally transformed) to its own folder.

    With ``keys``, later rows replace earlier ones of the same key, and every ``every`` batches a
    snapshot is written. Keep ``every`` the same for the life of a log."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare is not None else batch
        if keys is None:
            out.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")
            return
        if batch_id == 0:  # names the columns of a log that has no rows yet
            out.limit(0).write.mode("overwrite").parquet(f"{base}/part=columns/batch_id=-1")
        _write_part(out, f"{base}/part=batch-{batch_id % (2 * every)}", batch_id)
        if (batch_id + 1) % every == 0 and _files(batch.sparkSession, base):
            current = current_rows(batch.sparkSession, base, keys)
            _write_part(current, f"{base}/part=snapshot-{batch_id // every % 2}", batch_id)

    return write


def _write_part(rows: DataFrame, folder: str, batch_id: int) -> None:
    # The number of the batch is part of the file names, so readers pick folders without opening files.
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").partitionBy("batch_id").parquet(folder))


def _files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Kind (batch or snapshot) and batch number of each file of a log with snapshots."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    found = (re.search(r"/part=(batch|snapshot)-\d+/batch_id=(\d+)/", f) for f in files.load(path).inputFiles())
    return [(m[1], int(m[2])) for m in found if m]


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch.

    Of a log with snapshots, only the last finished snapshot and the batches after it are read. The
    job leaves these folders alone for its next ``SNAPSHOT_EVERY`` batches."""
    log = spark.read.parquet(path)
    if "part" in log.columns:
        files = _files(spark, path)
        snapshots = sorted({n for kind, n in files if kind == "snapshot"})
        # The newest snapshot may still be in the making unless a later batch has begun.
        if snapshots and max(n for _, n in files) == snapshots[-1]:
            snapshots.pop()
        since = snapshots[-1] if snapshots else -1
        is_snapshot = F.col("part").startswith("snapshot")
        log = log.filter((is_snapshot & (F.col("batch_id") == since)) | (~is_snapshot & (F.col("batch_id") > since))).drop("part")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_r")).select(*keys, "_r.*")


def all_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row written, without the batch column (for append-style results)."""
    return spark.read.parquet(path).drop("batch_id")


def parquet_arrivals(spark: SparkSession, folder: str, schema: StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Rows of Parquet files as they land in ``folder`` (oldest files first)."""
    reader: DataStreamReader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query (started with an available-now trigger) to finish, raising its error.

    Rows that came too late for the watermark raise one too: they are missing from the result."""
    # Only the latest batches are remembered, so late rows are counted while the query runs.
    late, until = {}, None if timeout_s is None else time.monotonic() + timeout_s
    ended = False
    while not ended and (until is None or time.monotonic() < until):
        ended = query.awaitTermination(1 if until is None else min(1, max(0.001, until - time.monotonic())))
        for p in query.recentProgress:
            now = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
            late[p.batchId] = max(now, late.get(p.batchId, 0))
    if query.exception() is not None:
        raise query.exception()
    if any(late.values()):
        raise RuntimeError(f"{sum(late.values())} rows came later than the watermark allows and were left out")
    return query
