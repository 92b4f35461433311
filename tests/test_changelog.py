"""The streaming changelog sink: a retried micro-batch replaces its own output, and the current
view takes each key from its latest batch."""

from types import SimpleNamespace

import pytest

from tablewise.streaming import changelog
from tablewise.streaming.changelog import all_rows, changelog_writer, current_rows


def test_retried_batches_are_written_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write = changelog_writer(sink)
    first = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v long")
    second = spark.createDataFrame([("A", 5)], "k string, v long")
    write(first, 0)
    write(second, 1)
    write(second, 1)                     # the same batch again, as after a failure
    assert sorted(map(tuple, current_rows(spark, sink, ["k"]).collect())) == [("A", 5), ("B", 2)]
    assert sorted(map(tuple, all_rows(spark, sink).collect())) == [("A", 1), ("A", 5), ("B", 2)]


def test_prepare_step_sees_the_batch_id(spark, tmp_path):
    from pyspark.sql import functions as F
    sink = str(tmp_path / "sink")
    write = changelog_writer(sink, lambda batch, batch_id: batch.withColumn("seen", F.lit(batch_id)))
    write(spark.createDataFrame([("A", 1)], "k string, v long"), 7)
    assert [tuple(r) for r in all_rows(spark, sink).collect()] == [("A", 1, 7)]


class _LongQuery:
    """Stands in for a query of 300 batches that remembers the last hundred."""

    done = 0

    def awaitTermination(self, timeout):
        self.done += 60
        return self.done == 300

    @property
    def recentProgress(self):
        late = lambda batch: SimpleNamespace(numRowsDroppedByWatermark=7 if batch == 20 else 0)
        return [SimpleNamespace(batchId=i, stateOperators=[late(i)]) for i in range(max(0, self.done - 100), self.done)]

    def exception(self):
        return None


def test_late_rows_of_early_batches_raise_an_error():
    with pytest.raises(RuntimeError, match="^7 rows"):
        changelog.run(_LongQuery())


def _rows(spark, sink):
    return sorted(map(tuple, current_rows(spark, sink, ["k"]).collect()))


def test_log_of_many_batches_keeps_a_bounded_number_of_folders(spark, tmp_path):
    sink, want = tmp_path / "sink", {}
    write = changelog_writer(str(sink), keys=["k"], every=3)
    for batch_id in range(20):
        rows = [] if batch_id in (0, 1, 7) else [(batch_id % 5, batch_id), (100 + batch_id, None)]
        batch = spark.createDataFrame(rows, "k long, v long").coalesce(1)
        write(batch, batch_id)
        if batch_id in (5, 12):
            write(batch, batch_id)       # the same batch again, as after a failure
        want |= dict(rows)
        assert _rows(spark, str(sink)) == sorted(want.items())
    assert len(list(sink.glob("part=*"))) == 2 * 3 + 3


def test_unfinished_snapshot_is_not_trusted(spark, tmp_path):
    sink = tmp_path / "sink"
    write = changelog_writer(str(sink), keys=["k"], every=2)
    for batch_id in range(4):
        write(spark.createDataFrame([(batch_id, 1), (9, batch_id)], "k long, v long").repartition(2, "k"), batch_id)
    # As if the job had stopped while it moved the files of its last snapshot into place.
    for file in sorted(sink.glob("part=snapshot-1/batch_id=3/*.parquet"))[1:] or sink.glob("part=snapshot-1/batch_id=3/*.parquet"):
        file.unlink()
    want = [(0, 1), (1, 1), (2, 1), (3, 1), (9, 3)]
    assert _rows(spark, str(sink)) == want
    write(spark.createDataFrame([(3, 1), (9, 3)], "k long, v long"), 3)
    write(spark.createDataFrame([(9, 4)], "k long, v long"), 4)
    assert _rows(spark, str(sink)) == want[:-1] + [(9, 4)]
