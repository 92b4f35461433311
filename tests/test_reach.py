from datetime import date, datetime, timedelta, timezone

import pytest
from table_rows import duck_rows, folder
from tablewise.plans.reach import country_reach_windows, reach_between
from tablewise.plans.visits import CLEAN_VISITS_SQL
from tablewise.sources.tables import AD_VISITS

EXACT = f"""
WITH v AS (SELECT country, city, CAST(timezone('UTC', visited_at) AS DATE) AS day FROM ({CLEAN_VISITS_SQL}) c),
     d AS (SELECT DISTINCT country, day FROM v)
SELECT d.country, d.day, count(*), count(DISTINCT v.city)
FROM d JOIN v ON v.country IS NOT DISTINCT FROM d.country AND v.day BETWEEN d.day - 27 AND d.day
GROUP BY 1, 2
"""


def near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.15 * exact) and (estimate == 0) == (exact == 0)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_windows_are_near_the_exact_counts(spark, tmp_path, data):
    got = {(r[0], r[1]): r[2:] for r in country_reach_windows(spark, folder(data), str(tmp_path / "daily")).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck_rows(folder(data), EXACT)}
    assert got.keys() == want.keys()
    for key, (visits, cities) in want.items():
        assert got[key][0] == visits and near(got[key][1], cities)


def test_any_range_follows_from_the_summaries(spark, tmp_path):
    # Made-up visits: one a day, cities recur every five days; country spellings and re-sent copies vary.
    start, rows = datetime(2018, 1, 1, 23, 30, tzinfo=timezone.utc), []
    for i in range(60):
        row = {"visit_id": i, "country": ["Peru", " PERU"][i % 2], "city": f"city {i % 5}", "clicked_on_ad": 1,
               "visited_at": start + timedelta(days=i), "received_at": start + timedelta(days=i)}
        rows += [tuple(row.get(f.name) for f in AD_VISITS.fields)] * 2
    unnamed = {"visit_id": 99, "visited_at": start, "received_at": start, "clicked_on_ad": 0}
    rows.append(tuple(unnamed.get(f.name) for f in AD_VISITS.fields))
    spark.createDataFrame(rows, AD_VISITS).write.parquet(str(tmp_path / "ad_visits.parquet"))
    daily = str(tmp_path / "daily")
    got = {(r[0], r[1]): tuple(r[2:]) for r in country_reach_windows(spark, str(tmp_path), daily).collect()}
    assert len(got) == 61 and got[None, date(2018, 1, 1)] == (1, 0)
    assert got["Peru", date(2018, 1, 3)] == (3, 3) and got["Peru", date(2018, 3, 1)] == (28, 5)
    some = reach_between(spark.read.parquet(daily), "2018-01-02", "2018-01-05")
    assert [tuple(r) for r in some.collect()] == [("Peru", 4, 4)]
