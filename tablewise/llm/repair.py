"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong role.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. The cheapest
edits that make one are found by dynamic programming over the turns. Conversations stream through tasks
ordered by turn, so one of any length needs the memory of a few rows: a first pass reads it from its end
and leaves one byte a turn, the best edit from each state; these bytes travel as rows of their own, and a
second pass reads them beside the turns and applies the edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import stored

#: Edits in alphabetical order, and what each costs; a cut-off turn that stays costs 1 more.
EDITS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Turns whose best edits one row holds.
BLOCK = 1 << 16
#: What a sound conversation can hold next, by state: nothing yet, system, user or assistant turn last.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLES = {"u": "user", "a": "assistant"}
_ENDS = (0, 4, 2, 0)  # cost of the turns to insert after the last
_LETTERS = "".join(EDITS)
_NONE = object()  # no conversation yet, as a null id is an id


def _insert(state: int) -> str:
    """Initial of the user or assistant turn that can follow."""
    return next(initial for initial in _NEXT[state] if initial in _ROLES)


@cache
def _edits(initial: str, fault: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Cost of the rest from each state before a turn, given that from each state behind it, and the best
    first edits, two bits a state.

    Of edits that cost the same, the first in the alphabet is best. What is inserted before the turn brings
    another state, from which the turn has an edit of its own."""
    costs, firsts = [], []
    extra = fault == "truncated"
    for state in range(4):
        ways = [(EDITS["D"] + ahead[state], "D")]
        if fault not in ("blank", "duplicate"):
            if initial in _NEXT[state]:
                ways.append((extra + ahead[_NEXT[state][initial]], "K"))
            ways.append((EDITS["R"] + extra + ahead[_NEXT[state][_insert(state)]], "R"))
        costs.append(min(ways)[0])
        firsts.append(min(ways)[1])
    for _ in range(3):  # up to three inserts lead through all states
        for state in range(4):
            way = EDITS["I"] + costs[_NEXT[state][_insert(state)]], "I"
            if way < (costs[state], firsts[state]):
                costs[state], firsts[state] = way
    return tuple(costs), sum(_LETTERS.index(first) << 2 * state for state, first in enumerate(firsts))


def faulty_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of each conversation as (id, place, turn, role, text, initial, fault, illegal).

    Places count from 1 by turn number, then role, then text, nulls first. ``fault`` is blank (no word),
    duplicate (role and text as in an earlier turn), truncated (no ``.``, ``!`` or ``?`` at the end) or null.
    ``illegal`` says that the role can't follow the one before. Null roles and texts count as empty. Ids
    can be of any type that a string tells apart."""
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).repartition("id")
    # Both windows keep to the rows of a conversation, so they need no further shuffle.
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text", "again")
    end = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    pair = F.concat(F.lag("initial").over(order), F.col("initial"))
    return (rows.withColumns({"again": earlier, "initial": F.left("role", F.lit(1))})
            .withColumns({"place": F.row_number().over(order), "fault": fault, "illegal": F.coalesce(F.lag("initial").over(order).isNotNull() & ~pair.isin("su", "ua", "au"), F.lit(False))})
            .select("id", "place", "turn", "role", "text", "initial", "fault", "illegal"))


def _best_edits(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks of at most ``size`` best edits (id, place of the first turn, edits) from turns in falling
    order of place."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, ahead, block = _NONE, _ENDS, bytearray()
        for batch in batches:
            out = []
            for id_, place, initial, fault in zip(batch["id"].tolist(), batch["place"].tolist(), batch["initial"], batch["fault"]):
                if id_ != now:
                    now, ahead = id_, _ENDS
                low = min(ahead)  # keeps the cases few, whatever has been paid before
                ahead, best = _edits(initial, fault or "", tuple(cost - low for cost in ahead))
                block.append(best)
                if place == 1 or len(block) == size:
                    out.append((id_, place, bytes(block[::-1])))
                    block.clear()
            yield pd.DataFrame(out, columns=["id", "place", "edits"])
    return blocks


def _applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edited turns from turns in order, each block of edits before the turns it is for."""
    now, state, step, block, first = _NONE, 0, 0, b"", 0

    def insert() -> tuple:
        nonlocal state, step
        initial = _insert(state)
        state, step = _NEXT[state][initial], step + 1
        return now, step, "I", None, _ROLES[initial], "", EDITS["I"]

    for batch in batches:
        out = []
        for id_, place, role, text, fault, edits in batch[["id", "place", "role", "text", "fault", "edits"]].itertuples(index=False, name=None):
            if edits is not None:
                if id_ != now:
                    while state in (1, 2):
                        out.append(insert())
                    now, state, step = id_, 0, 0
                block, first = edits, place
                continue
            while (edit := _LETTERS[block[place - first] >> 2 * state & 3]) == "I":
                out.append(insert())
            step += 1
            if edit != "D":
                role = role if edit == "K" else _ROLES[_insert(state)]
                state = _NEXT[state][role[0]]
            out.append((now, step, edit, place, None if edit == "D" else role, None if edit == "D" else text, EDITS[edit] + (edit != "D" and fault == "truncated")))
        yield pd.DataFrame(out, columns=["id", "step", "edit", "place", "role", "text", "cost"]).astype({"place": "Int32"})
    while state in (1, 2):
        yield pd.DataFrame([insert()], columns=["id", "step", "edit", "place", "role", "text", "cost"]).astype({"place": "Int32"})


def repaired_turns(spark: SparkSession, turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """The cheapest edits that make sound conversations of ``turns``, as ``faulty_turns`` gives them.

    One row for each edit: id, step from 1, ``edit`` (K keeps a turn, R gives it to the role that is due,
    D deletes it, I inserts an empty one), the ``place`` of the turn it is for, role and text as they are
    then (null if deleted) and cost. The repaired conversation is the rows that aren't deleted.

    Blank and duplicate turns are always deleted. Of equally cheap ways, the one whose edits come first in
    the alphabet is taken. A conversation's rows come together and in order. An empty table gives none."""
    turns, id_type = turns.withColumn("id", F.col("id").cast("string")), turns.schema["id"].dataType
    small = turns.select("id", "place", "initial", "fault").repartition("id").sortWithinPartitions("id", F.desc("place"))
    blocks = small.mapInPandas(_best_edits(block), "id string, place int, edits binary")
    both = turns.select("id", "place", "role", "text", "fault", F.lit(None).cast("binary").alias("edits")).unionByName(blocks, allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", "place", F.col("edits").isNull())
    edited = ordered.mapInPandas(_applied, "id string, step int, edit string, place int, role string, text string, cost int")
    return edited.withColumn("id", F.col("id").cast(id_type))


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, letters, cost, digest, empty = _NONE, [], 0, sha256(), True
    for batch in batches:
        out = []
        for id_, edit, role, text, price in batch[["id", "edit", "role", "text", "cost"]].itertuples(index=False, name=None):
            if id_ != now:
                if letters:
                    out.append((now, cost, "".join(letters), digest.hexdigest()))
                now, letters, cost, digest, empty = id_, [], 0, sha256(), True
            letters.append(edit)
            cost += price
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pd.DataFrame(out, columns=["name", "cost", "audit", "repaired_sha256"])
    if letters:
        yield pd.DataFrame([(now, cost, "".join(letters), digest.hexdigest())], columns=["name", "cost", "audit", "repaired_sha256"])


def repair_report(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its id, ``gaps`` (turn numbers missing between the first and the last),
    the numbers of ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, the ``cost`` of its repair,
    the edits' initials as ``audit``, and a SHA-256 of the repaired ``role:text`` lines.

    See ``faulty_turns`` and ``repaired_turns``; ``columns`` are the former's names of columns."""
    found = stored(spark, faulty_turns(turns, id_col, **columns), "turns")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = {kind: F.count_if(F.col("fault") == kind) for kind in ("blank", "duplicate", "truncated")} | {"illegal": F.count_if("illegal")}
    faults = found.groupBy("id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *(n.alias(kind) for kind, n in counts.items()))
    edits = repaired_turns(spark, found).withColumn("id", F.col("id").cast("string"))
    summed = edits.mapInPandas(_summed, "name string, cost long, audit string, repaired_sha256 string")
    joined = faults.join(summed, F.col("name").eqNullSafe(F.col("id").cast("string")))
    return joined.select(F.col("id").alias(id_col), "gaps", *counts, "cost", "audit", "repaired_sha256")
