"""Series operators against straightforward single-machine versions, with buckets small enough
that most records and gaps cross bucket boundaries."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewise.operators.ordering import global_positions, top_per_group
from tablewise.operators.series import gap_runs, order_bucket, record_breaks, record_flags


def brute_breaks(series):
    out = {}
    for key, values in series.items():
        vals = [v for _, v in sorted(values) if v is not None]
        highs = lows = 0
        for i, v in enumerate(vals):
            if i and v > max(vals[:i]):
                highs += 1
            if i and v < min(vals[:i]):
                lows += 1
        if vals:
            out[key] = (len(vals), highs, lows)
    return out


def brute_gaps(series):
    out = set()
    for key, orders in series.items():
        present = sorted(set(orders))
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                out.add((key, a + 1, b - 1, b - a - 1))
    return out


def random_series(seed):
    rnd = random.Random(seed)
    series = {}
    for k in range(12):
        n = rnd.choice([1, 2, 5, 40, 200])
        orders = rnd.sample(range(n * 2), n)
        series[f"p{k}"] = [(o, rnd.choice([None] + list(range(8)))) for o in orders]
    return series


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [None, 1, 3, 50])
def test_record_breaks_match_sequential_walk(spark, seed, width):
    series = random_series(seed)
    rows = [(k, o, v) for k, vals in series.items() for o, v in vals]
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "player string, game_no long, score int").repartition(5)
    got = record_breaks(df, "score", "game_no", ["player"], bucket=order_bucket("game_no", width))
    assert {r["player"]: (r["n"], r["new_highs"], r["new_lows"]) for r in got.collect()} == \
        brute_breaks(series)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [None, 1, 7])
def test_gap_runs_match_sequential_scan(spark, seed, width):
    series = {k: [o for o, _ in v] for k, v in random_series(seed).items()}
    rows = [(k, o) for k, orders in series.items() for o in orders]
    df = spark.createDataFrame(rows + rows[:5], "player string, game_no long")
    got = gap_runs(df, "game_no", ["player"], bucket_width=width)
    assert {tuple(r) for r in got.collect()} == brute_gaps(series)


def test_record_breaks_ties_and_single_values(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("b", 1, 9), ("c", 1, None)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = {r["k"]: tuple(r)[1:] for r in record_breaks(df, "v", "o", ["k"]).collect()}
    assert got == {"a": (3, 0, 0), "b": (1, 0, 0)}


def test_global_positions_and_ordered_files(spark, tmp_path):
    rnd = random.Random(7)
    rows = [(rnd.choice("ABC"), i, float(rnd.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "s string, d long, h double").repartition(6)
    order = [F.col("h").asc(), F.col("s").asc(), F.col("d").asc()]
    positioned = global_positions(spark, df, order, num_partitions=5)
    got = [(r["s"], r["d"], r["h"], r["position"]) for r in positioned.collect()]
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    assert sorted(got, key=lambda r: r[3]) == [(s, d, h, i + 1) for i, (s, d, h) in enumerate(expected)]
    out = str(tmp_path / "sorted")
    positioned.write.parquet(out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    in_file_order = [p for f in files for p in pq.read_table(os.path.join(out, f))["position"].to_pylist()]
    assert in_file_order == list(range(1, 501))


def test_top_per_group_keeps_latest(spark):
    rows = [("a", d) for d in range(8)] + [("b", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "k string, d long")
    got = top_per_group(df, ["k"], [F.col("d").desc()], 5, "recency").collect()
    assert sorted((r["k"], r["d"], r["recency"]) for r in got) == \
        [("a", 3, 5), ("a", 4, 4), ("a", 5, 3), ("a", 6, 2), ("a", 7, 1), ("b", 1, 2), ("b", 2, 1)]


@pytest.mark.parametrize("seed", [8, 9])
def test_record_flags_continue_from_a_prior_summary(spark, seed):
    series = random_series(seed)
    rows = [(k, o, v) for k, vals in series.items() for o, v in vals]
    df = spark.createDataFrame(rows, "player string, game_no long, score int")
    cut = 30
    head = df.filter(F.col("game_no") < cut)
    prior = head.filter(F.col("score").isNotNull()).groupBy("player").agg(
        F.max("score").alias("prior_max"), F.min("score").alias("prior_min"))
    tail_flags = record_flags(df.filter(F.col("game_no") >= cut), "score", "game_no", ["player"],
                              bucket=order_bucket("game_no", 4), prior=prior)
    whole_flags = record_flags(df, "score", "game_no", ["player"]).filter(F.col("game_no") >= cut)
    pick = ["player", "game_no", "new_high", "new_low"]
    assert sorted(map(tuple, tail_flags.select(pick).collect())) == \
        sorted(map(tuple, whole_flags.select(pick).collect()))
