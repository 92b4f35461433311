import math
import re
import unicodedata
from collections import Counter

import pytest
from table_rows import assert_same_rows, duck_rows, folder, spark_rows
from tablewise.plans.visits import CLEAN_VISITS_SQL, headline_word_effects
from tablewise.sources.tables import AD_VISITS


def effects(visits):
    """Expected rows from (headline, clicked) pairs."""
    of_word = lambda c: c == "-" or unicodedata.category(c)[0] in "LMN"
    seen, clicked = Counter(), Counter()
    for headline, click in visits:
        words = "".join(c if of_word(c) else " " for c in headline.lower()).split()
        for word in {w for w in words if re.search("[^-]", w)}:
            seen[word] += 1
            clicked[word] += click
    n, k = len(visits), sum(click for _, click in visits)
    for word, v in seen.items():
        c, margins = clicked[word], v * (n - v) * k * (n - k)
        statistic = n * (c * (n - v - k + c) - (v - c) * (k - c)) ** 2 / margins if margins else None
        p = None if statistic is None else min(1.0, math.erfc(math.sqrt(statistic / 2)) * len(seen))
        yield word, v, c, c / v, (k - c) / (n - v) if n > v else None, statistic, p


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_words_equal_a_count_by_hand(spark, data):
    visits = duck_rows(folder(data), f"SELECT ad_topic_line, clicked_on_ad FROM ({CLEAN_VISITS_SQL}) v WHERE ad_topic_line IS NOT NULL")
    got = sorted(spark_rows(headline_word_effects(spark, folder(data))))
    assert_same_rows(got, sorted(effects(visits)))


def test_hyphens_accents_and_repeats(spark, tmp_path):
    # Made-up headlines.
    lines = [("Face-to-Face — café, CAFÉ!", 1), ("cafe -- face", 0), ("  ", 1), (None, 1), ("café 2x", 1)]
    rows = [tuple({"visit_id": i, "ad_topic_line": t, "clicked_on_ad": c}.get(f.name) for f in AD_VISITS.fields) for i, (t, c) in enumerate(lines)]
    spark.createDataFrame(rows, AD_VISITS).write.parquet(str(tmp_path / "ad_visits.parquet"))
    got = {r["word"]: (r["visits"], r["clicks"], r["other_click_rate"]) for r in headline_word_effects(spark, str(tmp_path)).collect()}
    assert got == {"face-to-face": (1, 1, 0.5), "café": (2, 2, 0.0), "cafe": (1, 0, 1.0), "face": (1, 0, 1.0), "2x": (1, 1, 0.5)}
