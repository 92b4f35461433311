import heapq
import random
import re
from hashlib import sha256

from tablewise.llm import repair

SOUND = re.compile("(s?(ua)+)?")
BLANKS = " \t\n\x0b\x0c\r"


def report_by_hand(rows):
    """Faults of a conversation's (turn, role, text) and the cheapest repair, by search over whole repairs."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        words = text.strip(BLANKS)
        faults.append("blank" if not words else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else "truncated" if words[-1] not in ".!?" else "")
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal]
    heap = [(0, "", 0, "", ())]  # cost, audit, turns used, initials, repaired lines
    while True:
        cost, audit, used, initials, lines = heapq.heappop(heap)
        if used == len(rows) and SOUND.fullmatch(initials):
            return [*counts, cost, audit, sha256("\n".join(lines).encode()).hexdigest()]
        add = []
        if used < len(rows):
            _, role, text = rows[used]
            add.append((3, "D", 1, None, ""))
            if faults[used] not in ("blank", "duplicate"):
                late = faults[used] == "truncated"
                add += [(late, "K", 1, role, text), *((2 + late, "R", 1, r, text) for r in ("user", "assistant"))]
        add += [(2, "I", 0, r, "") for r in ("user", "assistant")]
        for price, letter, n, role, text in add:
            now = initials + (role or "")[:1] if role is not None else initials
            if (role is None or role) and any(SOUND.fullmatch(now + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, audit + letter, used + n, now, lines if role is None else (*lines, f"{role}:{text}")))


def _conversations(n):
    """Made-up conversations with every kind of fault, null and clashing turn."""
    rng = random.Random(6)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["A.", "B!", "A.", "cut", "C? \n", " \t", None, "é", "D."])
            rows += [(conv or None, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = _conversations(250)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, id string")
    got = {r.conv_id: list(r)[1:] for r in repair.repair_report(spark, turns).collect()}
    assert got == {c: report_by_hand([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    # Small blocks leave several rows of edits for a conversation.
    found = repair.faulty_turns(turns)
    assert sorted(map(str, repair.repaired_turns(spark, found, block=2).collect())) == sorted(map(str, repair.repaired_turns(spark, found).collect()))
    assert repair.repair_report(spark, turns.limit(0)).count() == 0


def test_one_giant_conversation_spans_many_batches(spark):
    # Made up: a long chat that lacks every tenth turn.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        rows = spark.range(30_000).filter("id % 10 <> 3").selectExpr("'chat' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, '.') text")
        edits = repair.repaired_turns(spark, repair.faulty_turns(rows)).orderBy("step").collect()
        report = repair.repair_report(spark, rows).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.step for r in edits] == list(range(1, 30_001)) and {r.id for r in edits} == {"chat"}
    assert [r.role for r in edits] == ["user", "assistant"] * 15_000
    assert report.audit == "KKKIKKKKKK" * 3000 and (report.gaps, report.cost, report.illegal) == (3000, 6000, 3000)
