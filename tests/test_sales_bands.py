from tablewise.plans.sales import sales_amount_bands


def test_bands_by_hand(spark, tmp_path):
    # Made-up sales.
    rows = [(1, "AB ", "Zoe", -5), (2, "ab", "Ann", 0), (3, "AB", "Zoe", 99), (4, "AB", None, 50), (5, "AB", "Zoe", 10), (6, "AB", "Ann", 1000), (7, "AB", "Ann", None), (8, "CD", None, None)]
    spark.createDataFrame(rows, "sale_id long, company string, person string, amount long").write.parquet(str(tmp_path / "staff_sales.parquet"))
    got = {(r.company, r.band): r for r in sales_amount_bands(spark, str(tmp_path)).collect()}
    assert set(got) == {(c, b) for c in ("AB", "CD") for b in range(12)}
    assert tuple(got["AB", 0]) == ("AB", 0, None, 0, 1, -5, {"": 0, "Zoe": 1}, ["", "Zoe"])
    assert tuple(got["AB", 1]) == ("AB", 1, 0, 100, 4, 159, {"": 1, "Zoe": 2, "Ann": 1}, ["", "Zoe", "Ann"])
    assert tuple(got["AB", 11]) == ("AB", 11, 1000, None, 1, 1000, {"": 0, "Ann": 1}, ["", "Ann"])
    assert tuple(got["CD", 5]) == ("CD", 5, 400, 500, 0, 0, {"": 0}, [""])
