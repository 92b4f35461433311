"""Table folders and comparison of result rows, shared by the tests."""

import datetime
import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
SOURCE_TABLES = ["daily_quotes", "ad_visits", "staff_sales", "spend_accounts", "feature_lines",
                 "game_scores"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def normalise(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return normalise(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def rows_of(result) -> list:
    return sorted((tuple(normalise(x) for x in r) for r in result), key=_sort_key)


def close(a, b, rel: float = 1e-9) -> bool:
    """Equal, with floats compared to a relative tolerance (summation order differs by engine)."""
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list) -> None:
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close(g, w), f"{g} != {w}"


def duck_rows(data_folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_folder}/{t}.parquet'")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df) -> list:
    return rows_of(df.collect())
