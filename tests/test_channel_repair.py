import pytest
from table_rows import folder
from tablewise.plans.spend import account_channel_repair, accounts, learn_channels
from tablewise.sources.tables import SPEND_ACCOUNTS, read_table


def test_held_out_channels_are_predicted(spark):
    assert learn_channels(accounts(spark, folder("sf0.01")))[1] >= 0.75


@pytest.mark.parametrize("data", ["sf0.1", "odd"])
def test_exactly_the_accounts_without_a_channel_are_repaired(spark, data):
    spends = " and ".join(f"{c} >= 0" for c in SPEND_ACCOUNTS.names[3:])
    want = read_table(spark, folder(data), "spend_accounts").filter(
        f"(channel is null or channel not in (1, 2)) and region in (1, 2, 3) and {spends}")
    got = account_channel_repair(spark, folder(data)).collect()
    assert sorted((r[0], r[1] or 0) for r in got) == sorted({(r["account_id"], r["channel"] or 0) for r in want.collect()})
    assert all(r["predicted_channel"] in (1, 2) and 0.5 <= r["probability"] <= 1 for r in got)


def test_nothing_is_repaired_without_valid_accounts(spark, tmp_path):
    # A made-up account with an invalid channel.
    spark.createDataFrame([(1, 0, 1, 5, 5, 5, 5, 5, 5)], SPEND_ACCOUNTS).write.parquet(str(tmp_path / "spend_accounts.parquet"))
    assert account_channel_repair(spark, str(tmp_path)).count() == 0
