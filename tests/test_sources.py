"""Readers, LibSVM parsing and the load jobs, including malformed input."""

import datetime
import os

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from table_rows import folder
from tablewise.sources import files
from tablewise.sources.games import resolve_series
from tablewise.sources.libsvm import dense_array, load_feature_lines, parse_lines, sparse_vectors, split_lines
from tablewise.sources.quotes import load_quotes, split_bars
from tablewise.sources.sales import normalise_sales
from tablewise.sources.spend import split_accounts
from tablewise.sources.tables import DAILY_QUOTES, read_table
from tablewise.sources.visits import COLUMNS as VISIT_COLUMNS
from tablewise.sources.visits import load_visits, split_visits

# Made-up LibSVM lines covering each malformation the parser must catch.
LINES = [
    (1, "three_class", "1 1:0.5 2:-0.25 3:0 4:1"),
    (2, "three_class", "  2 1:0.1 4:0.2 \r"),
    (3, "three_class", "0"),
    (4, "three_class", ""),
    (5, "three_class", "   "),
    (6, "three_class", "# a comment"),
    (7, "three_class", "1 0:0.5"),
    (8, "three_class", "1 2:0.5 1:0.3"),
    (9, "three_class", "1 2:0.5 2:0.3"),
    (10, "three_class", "1 5:0.5"),
    (11, "three_class", "x 1:0.5"),
    (12, "three_class", "1 1:abc"),
    (13, "three_class", "1 3:"),
    (14, "three_class", "1:0.5 2:0.1"),
    (15, "binary_sparse", "1 1:7 692:255"),
    (16, "binary_sparse", "0 693:1"),
    (17, "unknown_set", "1 1:1"),
]


def test_libsvm_lines(spark):
    lines = spark.createDataFrame(LINES, "line_id long, dataset string, line string")
    loaded = split_lines(lines)
    ok = {r["line_id"]: r for r in loaded.clean.collect()}
    bad = {r["line_id"] for r in loaded.rejected.collect()}
    assert set(ok) == {1, 2, 3, 15}
    assert bad == {7, 8, 9, 10, 11, 12, 13, 14, 16, 17}
    assert ok[1]["indices"] == [0, 1, 2, 3] and ok[1]["values"] == [0.5, -0.25, 0.0, 1.0]
    assert ok[2]["indices"] == [0, 3] and ok[2]["label"] == 2.0 and ok[2]["size"] == 4
    assert ok[3]["indices"] == [] and ok[3]["values"] == []
    assert ok[15]["indices"] == [0, 691] and ok[15]["size"] == 692
    dense = {r["line_id"]: r["d"] for r in loaded.clean.select("line_id", dense_array().alias("d")).collect()}
    assert dense[2] == [0.1, 0.0, 0.0, 0.2] and dense[3] == [0.0] * 4
    assert len(dense[15]) == 692 and dense[15][691] == 255.0


def test_every_line_is_parsed_or_quarantined(spark):
    lines = read_table(spark, folder("odd"), "feature_lines")
    loaded = split_lines(lines)
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    kept = lines.filter((F.length(text) > 0) & ~text.startswith("#")).count()
    ids_ok = {r[0] for r in loaded.clean.select("line_id").collect()}
    ids_bad = {r[0] for r in loaded.rejected.select("line_id").collect()}
    assert not ids_ok & ids_bad
    assert len(ids_ok) + len(ids_bad) == kept


def test_quote_checks_name_the_first_failure(spark):
    d = datetime.date(2020, 1, 2)
    rows = [
        ("OKAY", d, 10.0, 11.0, 9.0, 10.5, 100, None),
        ("OKAY", d, 10.0, 11.0, 9.0, 10.5, 100, None),
        ("NULL", d, None, 11.0, 9.0, 10.5, -1, None),
        ("ZERO", d, 10.0, 11.0, 9.0, 0.0, None, None),
        ("SWAP", d, 10.0, 9.0, 11.0, 10.5, 100, None),
        ("VOLU", d, 10.0, 11.0, 9.0, 10.5, -5, None),
        ("ZVOL", d, 10.0, 11.0, 9.0, 10.5, 0, 3.0),
    ]
    loaded = split_bars(spark.createDataFrame(rows, DAILY_QUOTES))
    assert sorted(r["symbol"] for r in loaded.clean.collect()) == ["OKAY", "ZVOL"]
    reasons = {r["symbol"]: r["reason"] for r in loaded.rejected.collect()}
    assert reasons == {"NULL": "missing price", "ZERO": "non-positive price",
                       "SWAP": "inconsistent range", "VOLU": "missing or negative volume"}


def test_quote_load_writes_partitioned_tables(spark, tmp_path):
    out = str(tmp_path)
    paths = load_quotes(spark, folder("odd"), out)
    written = spark.read.parquet(paths["clean"])
    quarantined = spark.read.parquet(paths["quarantine"])
    assert "year" in written.columns and os.path.isdir(os.path.join(paths["clean"], "year=2012"))
    raw = read_table(spark, folder("odd"), "daily_quotes")
    distinct_keys = raw.select("symbol", "trade_date").distinct().count()
    assert written.count() + quarantined.count() == distinct_keys
    assert written.join(quarantined, ["symbol", "trade_date"]).count() == 0


def test_visit_cleaning(spark, tmp_path):
    ts = datetime.datetime(2018, 5, 1, 12, 0, tzinfo=datetime.timezone.utc)
    # Made-up visits: a copy, padded and oddly cased text, and impossible values.
    rows = [
        (1, 60.0, 30, 5e4, 150.0, "  Great\tdeal  ", " Paris ", 1, "NORVANIA ", ts, ts, 1),
        (1, 60.0, 30, 5e4, 150.0, "  Great\tdeal  ", " Paris ", 1, "NORVANIA ", ts, ts, 1),
        (2, 50.0, 150, 5e4, 150.0, "x", "y", 0, "z", ts, ts, 0),
        (3, 50.0, None, 5e4, 150.0, "   ", "", 2, None, ts, ts, 0),
        (4, 50.0, 40, 5e4, 150.0, "x", "y", None, "\tnorvania", ts, ts, 3),
    ]
    from tablewise.sources.tables import AD_VISITS
    loaded = split_visits(spark.createDataFrame(rows, AD_VISITS))
    clean = loaded.clean.collect()
    assert len(clean) == 1 and clean[0]["country"] == "Norvania"
    assert clean[0]["ad_topic_line"] == "Great\tdeal" and clean[0]["city"] == "Paris"
    assert sorted(r["visit_id"] for r in loaded.rejected.collect()) == [2, 3, 4]
    assert loaded.clean.columns == VISIT_COLUMNS
    paths = load_visits(spark, folder("sf0.001"), str(tmp_path))
    assert "visit_date" in spark.read.parquet(paths["clean"]).columns


def test_spend_conflicting_duplicates_are_all_quarantined(spark):
    from tablewise.sources.tables import SPEND_ACCOUNTS
    rows = [
        (1, 1, 1, 1, 2, 3, 4, 5, 6), (1, 1, 1, 1, 2, 3, 4, 5, 6),
        (2, 2, 3, 1, 2, 3, 4, 5, 6), (2, 2, 3, 9, 2, 3, 4, 5, 6),
        (3, 0, 1, 1, 2, 3, 4, 5, 6), (4, 1, 1, None, 2, 3, 4, 5, 6), (5, 1, 1, 1, -2, 3, 4, 5, 6),
    ]
    loaded = split_accounts(spark.createDataFrame(rows, SPEND_ACCOUNTS))
    assert [r["account_id"] for r in loaded.clean.collect()] == [1]
    reasons = sorted((r["account_id"], r["reason"]) for r in loaded.rejected.collect())
    assert reasons == [(2, "conflicting rows for account_id"), (2, "conflicting rows for account_id"),
                       (3, "invalid channel"), (4, "missing spend"), (5, "negative spend")]


def test_game_re_entries_take_the_largest_score_id(spark):
    from tablewise.sources.tables import GAME_SCORES
    ts = datetime.datetime(2019, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(10, "p", 1, 5, ts), (10, "p", 1, 5, ts), (12, "p", 1, None, ts), (11, "p", 2, 7, ts)]
    got = {r["game_no"]: (r["score_id"], r["score"]) for r in
           resolve_series(spark.createDataFrame(rows, GAME_SCORES)).collect()}
    assert got == {1: (12, None), 2: (11, 7)}


def test_sales_normalisation_keeps_distinct_tickers(spark):
    raw = read_table(spark, folder("odd"), "staff_sales")
    loose = raw.select(F.upper(F.trim("company"))).distinct().count()
    assert normalise_sales(raw).select("company").distinct().count() == loose


def test_csv_round_trip(spark, tmp_path):
    bars = read_table(spark, folder("sf0.001"), "daily_quotes")
    out = str(tmp_path / "csv")
    bars.write.option("header", True).csv(out)
    assert sorted(files.read_csv(spark, out, schema=DAILY_QUOTES).collect()) == sorted(bars.collect())
    inferred = files.read_csv(spark, out)
    assert dict(inferred.dtypes)["trade_date"] == "date"


def test_csv_with_crlf_spaces_and_no_final_newline(spark, tmp_path):
    path = tmp_path / "ads.csv"
    path.write_bytes(b"Daily Time Spent on Site,Age,Clicked on Ad\r\n61.5,27,0\r\n80.2,,1")
    df = files.read_csv(spark, str(path))
    assert df.columns == ["Daily Time Spent on Site", "Age", "Clicked on Ad"]
    assert [tuple(r) for r in df.collect()] == [(61.5, 27, 0), (80.2, None, 1)]


def test_libsvm_file_round_trip(spark, tmp_path):
    vectors = parse_lines(read_table(spark, folder("sf0.001"), "feature_lines")) \
        .filter(F.col("dataset") == "three_class")
    text = vectors.select(F.concat_ws(" ", F.col("label").cast("string"), F.concat_ws(" ", F.transform(
        F.arrays_zip("indices", "values"),
        lambda e: F.concat((e["indices"] + 1).cast("string"), F.lit(":"), e["values"].cast("string")))))
        .alias("value"))
    out = str(tmp_path / "svm")
    text.write.text(out)
    back = files.read_libsvm(spark, out, num_features=4)
    want = sorted((r["label"], tuple(r["d"])) for r in vectors.select("label", dense_array().alias("d")).collect())
    got = sorted((r["label"], tuple(float(x) for x in r["features"].toArray())) for r in back.collect())
    assert got == want


def test_feature_line_load_writes_vectors_and_quarantine(spark, tmp_path):
    paths = load_feature_lines(spark, folder("odd"), str(tmp_path))
    written = spark.read.parquet(paths["clean"])
    quarantined = spark.read.parquet(paths["quarantine"])
    assert written.columns == ["line_id", "dataset", "label", "size", "indices", "values"]
    assert quarantined.count() > 0 and set(quarantined.columns) >= {"line_id", "line", "reason"}
    assert written.join(quarantined, "line_id").count() == 0


def test_very_long_lines_are_parsed_or_set_aside(spark):
    # Made-up lines of 100,000 tokens beside short ones.
    long = "1" + "".join(f" {i}:1" for i in range(1, 100_001))
    rows = [(1, "three_class", "1 1:0.5"), (2, "binary_sparse", long), (3, "binary_sparse", long + " x"), (4, "three_class", "0")]
    loaded = split_lines(spark.createDataFrame(rows, "line_id long, dataset string, line string"))
    assert {r["line_id"] for r in loaded.clean.collect()} == {1, 4}
    assert {r["line_id"]: r["line"] for r in loaded.rejected.collect()} == {2: long, 3: long + " x"}


def test_sparse_vectors_hold_the_parsed_values(spark):
    lines = [(1, "three_class", "0 1:0.5 3:-2"), (2, "three_class", "1"), (3, "three_class", "2 4:0")]
    parsed = parse_lines(spark.createDataFrame(lines, "line_id long, dataset string, line string"))
    rows = {r["line_id"]: r["features"] for r in sparse_vectors(spark, parsed).collect()}
    assert rows == {1: SparseVector(4, {0: 0.5, 2: -2.0}), 2: SparseVector(4, {}), 3: SparseVector(4, {3: 0.0})}
