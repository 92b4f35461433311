from datetime import date

import pytest
from tablewise.plans.quotes import market_return_beta, quote_drawdowns
from tablewise.sources.tables import DAILY_QUOTES


def write_bars(spark, folder, closes):
    """Made-up bars, one a day from the first of January, each delivered twice."""
    rows = []
    for symbol, series in closes.items():
        for day, close in enumerate(series, 1):
            bar = {"symbol": symbol, "trade_date": date(2020, 1, day), "volume": 1}
            rows.append(tuple(bar.get(f.name, float(close)) for f in DAILY_QUOTES.fields))
    spark.createDataFrame(rows * 2, DAILY_QUOTES).write.parquet(f"{folder}/daily_quotes.parquet")


def test_drawdowns_by_hand(spark, tmp_path):
    write_bars(spark, tmp_path, {"BACK": [100, 120, 60, 90, 120, 130], "LOST": [10, 10, 5, 8, 5], "RISE": [1, 2, 2]})
    day = lambda n: date(2020, 1, n)
    assert sorted(map(tuple, quote_drawdowns(spark, str(tmp_path)).collect())) == [
        ("BACK", -0.5, day(2), 120.0, day(3), 60.0, day(5)),
        ("LOST", -0.5, day(1), 10.0, day(3), 5.0, None),
        ("RISE", 0.0, None, None, None, None, None)]


def test_market_beta_by_hand(spark, tmp_path):
    write_bars(spark, tmp_path, {"CALM": [100, 110, 99], "NEW": [7], "WILD": [100, 130, 91]})
    market = str(tmp_path / "market")
    for out_path in (None, market):
        calm, new, wild = sorted(map(tuple, market_return_beta(spark, str(tmp_path), out_path).collect()))
        assert calm == ("CALM", 2, pytest.approx(0.5), pytest.approx(1))
        assert new == ("NEW", 0, None, None)
        assert wild == ("WILD", 2, pytest.approx(1.5), pytest.approx(1))
    assert sorted(map(tuple, spark.read.parquet(market).collect())) == [
        (date(2020, 1, 2), pytest.approx(0.2)), (date(2020, 1, 3), pytest.approx(-0.2))]
