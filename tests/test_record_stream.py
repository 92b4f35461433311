import random

import pytest
from tablewise.operators.series import record_breaks
from tablewise.sources.games import resolve_series
from tablewise.sources.tables import GAME_SCORES
from tablewise.streaming.changelog import current_rows, run
from tablewise.streaming.jobs import start_score_record_breaks


@pytest.mark.parametrize("width", [3, 1 << 16])
def test_counts_equal_the_batch_result_after_every_restart(spark, tmp_path, width):
    # Made-up scores: games in any order, re-entered games, copies, missing scores, negative numbers.
    rng = random.Random(width)
    rows = [(i, rng.choice("abc"), rng.randrange(-5, 25), rng.choice([None, *range(-20, 20)]), None) for i in range(150)]
    rows += [(200, "unscored", 1, None, None), (201, "once", 7, 4, None)] + rng.sample(rows, 20)
    rng.shuffle(rows)
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    for upto in (60, 61, len(rows)):
        done = 0 if upto == 60 else 60 if upto == 61 else 61
        spark.createDataFrame(rows[done:upto], GAME_SCORES).coalesce(1).write.mode("append").parquet(source)
        run(start_score_record_breaks(spark, source, sink, checkpoint, bucket_width=width))
        got = current_rows(spark, sink, ["player"]).filter("games > 0").select("player", "games", "new_highs", "new_lows")
        want = record_breaks(resolve_series(spark.createDataFrame(rows[:upto], GAME_SCORES)), "score", "game_no", ["player"], count_name="games")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
