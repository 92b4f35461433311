import pytest
from pyspark.sql import functions as F
from tablewise.plans import visits
from tablewise.sources.tables import read_table
from tablewise.streaming import jobs
from tablewise.streaming.changelog import current_rows, run
from table_rows import folder


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Three monthly deliveries of four files each, rows dealt to a month's files at random."""
    root = tmp_path_factory.mktemp("visits")
    rows = read_table(spark, folder("sf0.01"), "ad_visits").filter("received_at < '2018-04-01'")
    for month in (1, 2, 3):
        own = rows.filter(F.month("received_at") == month)
        for part in range(4):
            own.filter(F.abs(F.hash("visit_id")) % 4 == part).coalesce(1).write.mode("append").parquet(str(root / "source"))
    rows.write.parquet(str(root / "whole" / "ad_visits.parquet"))
    return root


def test_no_visit_is_lost_over_many_small_batches(spark, deliveries):
    run(jobs.start_hourly_clicks(spark, *(str(deliveries / d) for d in ("source", "sink", "checkpoint")), files_per_batch=1))
    got = current_rows(spark, str(deliveries / "sink"), ["window_start"]).agg(F.sum("visits"), F.sum("clicks")).first()
    want = visits.visits(spark, str(deliveries / "whole")).agg(F.count("*"), F.count_if(F.col("clicked_on_ad") == 1)).first()
    assert tuple(got) == tuple(want)


def test_visits_that_come_too_late_raise_an_error(spark, deliveries):
    with pytest.raises(RuntimeError, match="later than the watermark"):
        run(jobs.start_hourly_clicks(spark, *(str(deliveries / d) for d in ("source", "sink2", "checkpoint2")), files_per_batch=1, lateness="1 hour"))
