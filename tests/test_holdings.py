from datetime import date, timedelta

import numpy as np
from tablewise.plans.holdings import return_peers


def test_peers_equal_a_comparison_of_all_pairs(spark):
    # Made-up returns: three groups that move together, gaps, a copy of a series, one that never moves, a short one.
    rng = np.random.default_rng(5)
    common = rng.normal(0, 0.01, (3, 60))
    series = {f"S{i:02}": common[i % 3] * rng.random() + rng.normal(0, 0.004, 60) for i in range(30)}
    series |= {"COPY": series["S04"].copy(), "FLAT": np.full(60, 0.001), "NEW": np.r_[np.full(45, np.nan), common[0, 45:]]}
    for name in ("S01", "S02", "S07"):
        series[name] = np.where(rng.random(60) < 0.3, np.nan, series[name])
    rows = [(s, date(2020, 1, 1) + timedelta(days=d), None if np.isnan(r) else float(r))
            for s, values in series.items() for d, r in enumerate(values)]
    returns = spark.createDataFrame(rows, "symbol string, trade_date date, ret double")

    want = set()
    for s, mine in series.items():
        found = []
        for p, other in series.items():
            both = ~np.isnan(mine) & ~np.isnan(other)
            if p != s and both.sum() >= 20 and np.ptp(mine[both]) > 0 and np.ptp(other[both]) > 0:
                found.append((-round(float(np.corrcoef(mine[both], other[both])[0, 1]), 6), p, int(both.sum())))
        want |= {(s, rank, p, -c, n) for rank, (c, p, n) in enumerate(sorted(found)[:4], 1)}
    for block in (7, 500):
        got = return_peers(returns, peers=4, min_days=20, block=block)
        assert {tuple(r) for r in got.select("symbol", "rank", "peer", "correlation", "shared_days").collect()} == want
    assert return_peers(returns.filter("false")).count() == 0
