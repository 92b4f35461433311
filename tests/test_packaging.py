"""The package imports without a running Spark session, and the ordered export writes files whose
name order and row order give the global order."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from table_rows import folder
from tablewise.plans import quotes

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    modules = ["tablewise.plans.catalog", "tablewise.plans.clicks", "tablewise.plans.games",
               "tablewise.plans.quotes", "tablewise.plans.sales", "tablewise.plans.spend",
               "tablewise.plans.vectors", "tablewise.plans.visits", "tablewise.streaming.jobs",
               "tablewise.streaming.changelog", "tablewise.session"]
    code = "import importlib\n" + "".join(f"importlib.import_module('{m}')\n" for m in modules) + \
        "from pyspark import SparkContext\nassert SparkContext._active_spark_context is None\n"
    done = subprocess.run([sys.executable, "-c", code], cwd=REPO, capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_sorted_export_files_follow_the_global_order(spark, tmp_path):
    out = str(tmp_path / "bars")
    positioned = quotes.quote_sorted_export(spark, folder("sf0.01"), out_path=out)
    n = positioned.count()
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    assert len(files) > 1
    table = [pq.read_table(os.path.join(out, f)).to_pydict() for f in files]
    positions = [p for t in table for p in t["position"]]
    highs = [h for t in table for h in t["high"]]
    assert positions == list(range(1, n + 1))
    assert all(a <= b for a, b in zip(highs, highs[1:]))
    assert n == quotes.quote_file_load(spark, folder("sf0.01")).count()


def test_global_positions_of_no_rows(spark):
    from pyspark.sql import functions as F
    from tablewise.operators.ordering import global_positions
    empty = spark.createDataFrame([], "k long")
    assert global_positions(spark, empty, [F.col("k")]).count() == 0
