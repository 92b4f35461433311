import random
import re
from collections import Counter

from pyspark.sql import functions as F
from tablewise.llm import rules


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def made_up_texts():
    rng = random.Random(6)
    texts = [None, "", " \n\x0b", "one", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "é b | c\x1cd <é>"]
    for n in (60, 60, 400, 3000):
        texts += [" ".join(rng.choices(["alpha", "beta", "gamma", "delta\n", "é", "o,"], k=n)), " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))]
    return texts + [texts[-1] + "\n" + texts[-1], " ".join(f"w{i}*** " for i in range(80)), " ".join(f"LOUD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(80))]


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, words string")
    got = sorted(rules.judge(spark, docs).collect())
    assert [tuple(r)[1:7] for r in got] == [by_hand(t) for t in [*texts, texts[-1]]]
    assert [r.failed_rule for r in got[-3:]] == ["symbols", "capitals", "capitals"] and got[-5].doc_id == len(texts) - 4
    assert rules.judge(spark, docs.limit(0)).count() == 0


def test_order_never_changes_the_verdict(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    verdicts = []
    for turned in (False, True):
        monkeypatch.setattr(rules, "rule_order", lambda spark, texts, which, t=turned: sorted(which, reverse=t))
        verdicts.append([(r.doc_id, r.kept) for r in sorted(rules.judge(spark, docs).collect())])
    assert verdicts[0] == verdicts[1]


def test_cheap_rules_that_reject_come_first(spark):
    docs = spark.createDataFrame([("word " * 200,)] * 300, "text string")
    order = rules.rule_order(spark, docs, {"never": lambda t: F.lit(False), "always": lambda t: F.lit(True)})
    assert order == ["always", "never"]
