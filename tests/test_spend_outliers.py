from tablewise.plans.spend import spend_outlier_accounts
from tablewise.sources.tables import SPEND_ACCOUNTS


def test_outliers_by_hand(spark, tmp_path):
    # Made-up accounts. Quartiles of channel 1 are 3 and 15 for fresh, 99 and 399 for milk.
    fresh, milk = [0, 3, 9, 15, 2000], [3199, 5, 99, 200, 399]
    rows = [(i, 1, 1, f, m, 10, 10, 10, 10) for i, (f, m) in enumerate(zip(fresh, milk))] + [(9, 2, 1, 10**6, 0, 0, 0, 0, 0)]
    spark.createDataFrame(rows, SPEND_ACCOUNTS).write.parquet(str(tmp_path / "spend_accounts.parquet"))
    assert sorted(map(tuple, spend_outlier_accounts(spark, str(tmp_path)).collect())) == [
        (1, "milk", 1, 5, 11.5, 3199.0), (4, "fresh", 1, 2000, -0.5, 127.0)]
