"""Row accounts of the loads: hand-worked rows, empty tables, and counts of the real tables."""

import datetime as dt
import logging

import pytest

from table_rows import folder
from tablewise.plans import catalog
from tablewise.sources import reconciliation
from tablewise.sources.games import load_games
from tablewise.sources.sales import load_sales
from tablewise.sources.spend import load_accounts
from tablewise.sources.tables import SCHEMAS

DAY, NOW = dt.date(2016, 1, 4), dt.datetime(2018, 1, 1)
BAR = ("ABCD", DAY, 2.0, 3.0, 1.0, 2.5, 10, None)
VISIT = (1, 10.0, 30, 5.0, 100.0, "Ad", "Town", 1, "Land", NOW, NOW, 1)
# Made up: (rows, delivered, copies, set aside, rejected, accepted).
CASES = {
    "daily_quotes": ([BAR, BAR, BAR, ("ABCD", dt.date(2016, 1, 5), 0.0, 3.0, 1.0, 2.5, 10, None)], 4, 2, 0, 1, 1),
    "ad_visits": ([VISIT, VISIT, (2, *VISIT[1:2], 5, *VISIT[3:]), (3, *VISIT[1:])], 4, 1, 0, 1, 2),
    "staff_sales": ([(1, "ABCD", None, 5), (2, "abcd", "Ann", None)], 2, 0, 0, 0, 2),
    "spend_accounts": ([(1, 1, 1, 0, 1, 2, 3, 4, 5), (2, 0, 1, 0, 1, 2, 3, 4, 5), (3, 2, 3, 0, -1, 2, 3, 4, 5)], 3, 0, 0, 2, 1),
    "feature_lines": ([(1, "three_class", "1 1:2"), (2, "three_class", " "), (3, "three_class", "#"), (4, "three_class", "1 0:2")], 4, 0, 2, 1, 1),
    "game_scores": ([(1, "p", 1, 50, NOW), (1, "p", 1, 50, NOW), (7, "p", 1, 51, NOW), (3, "p", 2, None, NOW)], 4, 1, 1, 0, 2),
}

@pytest.mark.parametrize("empty", [False, True])
def test_hand_worked_rows(spark, tmp_path, empty):
    for name, (rows, *_) in CASES.items():
        spark.createDataFrame([] if empty else rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r[0]: list(r)[1:] for r in catalog.load_reconciliation(spark, str(tmp_path)).collect()}
    assert got == {name: [0] * 5 if empty else counts for name, (_, *counts) in CASES.items()}


def test_counts_of_whole_tables_add_up(spark):
    for name in ("sf0.01", "odd"):
        for row in catalog.load_reconciliation(spark, folder(name)).collect():
            assert row.delivered == row.copies + row.set_aside + row.rejected + row.accepted > 0


def test_lost_rows_are_reported(spark, tmp_path, monkeypatch, caplog):
    for name, (rows, *_) in CASES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = reconciliation.LOADS["staff_sales"]
    monkeypatch.setitem(reconciliation.LOADS, "staff_sales", lambda raw: kept(raw.filter("sale_id > 1")))
    with caplog.at_level(logging.WARNING):
        reconciliation.reconcile_loads(spark, str(tmp_path))
    assert [r.getMessage() for r in caplog.records if r.name == reconciliation.__name__] == ["staff_sales: 2 rows were delivered, but 1 are accounted for"]


def test_load_jobs_write_the_accepted_rows(spark, tmp_path):
    for name in ("staff_sales", "spend_accounts", "game_scores"):
        spark.createDataFrame(CASES[name][0], SCHEMAS[name]).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    raw, out = f"{tmp_path}/raw", f"{tmp_path}/clean"
    read = lambda path: sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert read(load_sales(spark, raw, out)["clean"]) == [(1, "ABCD", None, 5), (2, "ABCD", "Ann", None)]
    games = spark.read.parquet(load_games(spark, raw, out)["clean"]).select("score_id", "player", "game_no", "score").collect()
    assert sorted(map(tuple, games)) == [(3, "p", 2, None), (7, "p", 1, 51)]
    accounts = load_accounts(spark, raw, out)
    assert read(accounts["clean"]) == CASES["spend_accounts"][0][:1]
    assert {r["account_id"]: r["reason"] for r in spark.read.parquet(accounts["quarantine"]).collect()} == {2: "invalid channel", 3: "negative spend"}
