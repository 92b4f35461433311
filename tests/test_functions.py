"""Column helpers: collections, text and calendar parts, including edge cases."""

import datetime

from pyspark.sql import functions as F

from tablewise.functions.collections import map_put, prepend, sorted_keys, step_range
from tablewise.functions.text import capitalize_first, collapse_ws, shorten, slice_text, strip_to_null, zero_padded
from tablewise.functions.time import calendar_parts, utc_date, utc_hour, utc_text


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_step_range_excludes_its_end_and_allows_empty(spark):
    r = one(spark, step_range(0, 1000, 5).alias("a"), step_range(3, 3).alias("b"),
            step_range(5, 1).alias("c"), step_range(0, 10, 3).alias("d"))
    assert r["a"][0] == 0 and r["a"][-1] == 995 and len(r["a"]) == 200
    assert r["b"] == [] and r["c"] == [] and r["d"] == [0, 3, 6, 9]


def test_prepend_and_map_put(spark):
    r = one(spark, prepend(F.array(F.lit(2), F.lit(3)), F.lit(1)).alias("a"),
            prepend(F.array().cast("array<int>"), F.lit(7)).alias("e"),
            map_put(F.create_map(F.lit("a"), F.lit(1), F.lit("b"), F.lit(2)), "a", 9).alias("m"),
            map_put(F.create_map(F.lit("a"), F.lit(1)), "z", 3).alias("n"),
            sorted_keys(F.create_map(F.lit("b"), F.lit(1), F.lit("a"), F.lit(2))).alias("k"))
    assert r["a"] == [1, 2, 3] and r["e"] == [7]
    assert r["m"] == {"a": 9, "b": 2} and r["n"] == {"a": 1, "z": 3} and r["k"] == ["a", "b"]


def test_text_helpers(spark):
    r = one(spark, slice_text(F.lit("Scala"), 0, 4).alias("s"), slice_text(F.lit("A"), 0, 2).alias("i"),
            slice_text(F.lit("abc"), 5, 9).alias("past"),
            strip_to_null(F.lit(" \t ")).alias("blank"), strip_to_null(F.lit("\tx \r")).alias("x"),
            collapse_ws(F.lit("a  \t b")).alias("c"), capitalize_first(F.lit("nORVANIA")).alias("cap"),
            shorten(F.lit("x" * 40), 32).alias("short"), shorten(F.lit("tiny"), 32).alias("tiny"),
            zero_padded(F.lit(60), 6).alias("z"), zero_padded(F.lit(1234567), 6).alias("long"),
            zero_padded(F.lit(None).cast("bigint"), 6).alias("none"))
    assert (r["s"], r["i"], r["past"]) == ("Scal", "A", "")
    assert r["blank"] is None and r["x"] == "x" and r["c"] == "a b" and r["cap"] == "Norvania"
    assert r["short"] == "x" * 32 + "..." and r["tiny"] == "tiny"
    assert (r["z"], r["long"], r["none"]) == ("000060", "1234567", None)


def test_calendar_parts_on_edge_dates(spark):
    dates = [datetime.date(2021, 1, 3), datetime.date(2020, 2, 29), datetime.date(2021, 1, 1),
             datetime.date(2015, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = {r["d"]: r for r in df.select("d", *[v.alias(k) for k, v in calendar_parts("d").items()]).collect()}
    sunday = got[datetime.date(2021, 1, 3)]
    assert sunday["day_of_week"] == 1 and sunday["iso_week"] == 53
    leap = got[datetime.date(2020, 2, 29)]
    assert leap["day_of_year"] == 60 and leap["month_end"] == datetime.date(2020, 2, 29)
    assert got[datetime.date(2021, 1, 1)]["iso_week"] == 53
    assert got[datetime.date(2015, 12, 31)]["iso_week"] == 53


def test_instants_read_in_utc_across_a_daylight_saving_change(spark):
    # The test session runs in America/New_York; 05:30 and 06:30 UTC on 2018-11-04 are both
    # 01:30 local time.
    utc = datetime.timezone.utc
    instants = [datetime.datetime(2018, 11, 4, 5, 30, tzinfo=utc),
                datetime.datetime(2018, 11, 4, 6, 30, 0, 123456, tzinfo=utc),
                datetime.datetime(2018, 12, 31, 23, 59, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    got = df.select(utc_hour("t").alias("h"), utc_date("t").alias("d"), utc_text("t").alias("s")).collect()
    assert [r["h"] for r in got] == [5, 6, 23]
    assert got[2]["d"] == datetime.date(2018, 12, 31)
    assert got[1]["s"] == "2018-11-04 06:30:00.123456"
