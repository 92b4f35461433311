"""Results do not depend on how many shuffle partitions a session uses."""

import pytest

from table_rows import folder, rows_of
from tablewise.plans import games, quotes, sales, visits

QUERIES = [quotes.quote_record_breaks, quotes.quote_sorted_export, quotes.symbol_year_dashboard,
           quotes.quote_latest_bars, games.score_record_breaks, games.player_game_gaps,
           games.top_players, games.player_score_profile, sales.seller_amount_lists,
           visits.visit_keyed_split]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_with_other_partition_counts(spark, query):
    d = folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(query(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
