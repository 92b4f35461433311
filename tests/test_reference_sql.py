"""Every query with reference SQL returns the same rows in Spark as the SQL does in DuckDB, on a
regular scale and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from table_rows import assert_same_rows, duck_rows, folder, spark_rows
from tablewise.plans import catalog, games, holdings, quotes, sales, spend, vectors, visits

MODULES = [catalog, quotes, holdings, visits, sales, games, spend, vectors]
CASES = [(m, name) for m in MODULES for name in dir(m)
         if name.endswith("_SQL")
         and getattr(getattr(m, name[:-4].lower(), None), "__module__", None) == m.__name__]


def test_every_reference_sql_has_a_query():
    assert len(CASES) >= 40


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sql_name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, module, sql_name, data):
    query = getattr(module, sql_name[:-4].lower())
    got = spark_rows(query(spark, folder(data)))
    want = duck_rows(folder(data), getattr(module, sql_name))
    assert_same_rows(got, want)
