from datetime import datetime, timedelta, timezone

from tablewise.plans.visits import WAITING_HOURS, visit_watermark_losses
from tablewise.sources.tables import AD_VISITS


def losses(spark, folder, visits):
    """Losses of made-up visits, given as (hours until the visit, hours until it was received, clicked)."""
    at = lambda hours: datetime(2018, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    rows = []
    for i, (visited, received, clicked) in enumerate(visits):
        row = {"visit_id": i, "visited_at": at(visited), "received_at": at(received), "clicked_on_ad": clicked}
        rows += [tuple(row.get(f.name) for f in AD_VISITS.fields)] * 2
    spark.createDataFrame(rows, AD_VISITS).write.parquet(f"{folder}/ad_visits.parquet")
    return sorted(tuple(r) for r in visit_watermark_losses(spark, str(folder)).collect())


def test_losses_by_hand(spark, tmp_path):
    # The visit at 2:00 closes hour 0 after a wait of one hour, and hour 1 without a wait. Visits received
    # with it are safe, as is one from its own hour.
    got = losses(spark, tmp_path, [(0.5, 1, 0), (2, 3, 0), (0.9, 3, 1), (0.2, 4, 1), (0.3, 4, 0), (1.9, 4, 1), (2.5, 9, 1)])
    assert got == [(0, 3, 2, 2, 3 / 7), (1, 2, 1, 1, 2 / 7)] + [(w, 0, 0, 0, 0.0) for w in WAITING_HOURS[2:]]


def test_no_visits_give_no_losses(spark, tmp_path):
    assert losses(spark, tmp_path, []) == [(w, 0, 0, 0, None) for w in WAITING_HOURS]
