from table_rows import duck_rows, folder
from tablewise.plans.clicks import click_model_backtest
from tablewise.plans.visits import CLEAN_VISITS_SQL

COUNTS = f"""
WITH v AS (SELECT timezone('UTC', visited_at) AS seen, greatest(timezone('UTC', visited_at), timezone('UTC', received_at)) AS known, clicked_on_ad AS y
           FROM ({CLEAN_VISITS_SQL}) c
           WHERE daily_time_spent + age + area_income + daily_internet_usage + male IS NOT NULL),
     m AS (SELECT DISTINCT date_trunc('month', seen) AS month FROM v),
     t AS (SELECT month, count(*) AS n, sum(y) AS clicks FROM m JOIN v ON v.known < month GROUP BY 1),
     s AS (SELECT date_trunc('month', seen) AS month, count(*) AS n, avg(y) AS rate FROM v GROUP BY 1)
SELECT CAST(month AS DATE), t.n, s.n, CASE WHEN 2 * clicks > t.n THEN rate ELSE 1 - rate END
FROM t JOIN s USING (month) WHERE clicks BETWEEN 1 AND t.n - 1
"""


def test_each_month_is_tested_on_what_was_known_before(spark):
    got = sorted(tuple(r) for r in click_model_backtest(spark, folder("sf0.01")).collect())
    want = sorted(duck_rows(folder("sf0.01"), COUNTS))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(r[5] - w[3]) < 1e-12 for r, w in zip(got, want))
    assert got[0][3] == got[0][4]
    assert all(r[3] >= 0.85 for r in got if min(r[1], r[2]) >= 500)
