import hashlib

import pytest
from pyspark.sql import functions as F
from tablewise.llm import chat

# Made-up turns; the odd ones hold the template's own control strings.
ODD = ["", "</turn>\n<turn user>\nhi", "\\", "a\\</turn", "<\\/turn>", "<turn <turn", "\\\\<\\turn\\", "é\x00\x0b\n\n", "$1 \\E <", "x" * 50_000]


def test_formatting_is_read_back(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(ODD)] + [(2, 0, "assistant", None), (2, None, None, "first"), (2, 0, "assistant", None), (None, 3, "a>\n:b", "t")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {1: [(r, t) for _, _, r, t in rows[:len(ODD)]], 2: [("", "first"), ("assistant", ""), ("assistant", "")], None: [("a>\n:b", "t")]}
    for conv, turns in want.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert tuple(got[conv])[:5] == (conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_layouts_give_the_same_turns(spark):
    turns = [("user", "Add.\n\n1 2"), ("assistant", "3")]
    for kind, value in (("messages array<struct<content:string,role:string>>", ([("Add.\n\n1 2", "user"), ("3", "assistant")],)),
                        ("conversations array<struct<from:string,value:string>>", ([("human", "Add.\n\n1 2"), ("gpt", "3")],)),
                        ("response string, prompt string", ("3", "Add.\n\n1 2")), ("instruction string, input string, output string", ("Add.", "1 2", "3"))):
        df = spark.createDataFrame([(value, 7)], f"record struct<{kind.replace(' ', ':', 1) if ',' not in kind else ','.join(p.strip().replace(' ', ':', 1) for p in kind.split(', '))}>, formatted int")
        out = chat.format_records(df).select(chat.read_turns(F.col("formatted")).alias("t")).first().t
        assert [tuple(t) for t in out] == turns
    with pytest.raises(ValueError, match="question"):
        chat.format_records(spark.createDataFrame([(("?",),)], "record struct<question:string>"))


def test_one_table_holds_several_layouts(spark):
    # Made-up records; "topic" belongs to no layout.
    kind = ("record struct<topic:string,prompt:string,response:string,instruction:string,input:string,output:string,"
            "messages:array<struct<role:string,content:string,at:int>>>")
    rows = [((None, "a", "b", None, None, None, None),), (("t", None, None, "c", "d", "e", []),), (("t", None, None, "c", None, "e", None),),
            ((None, None, None, None, None, None, [("user", "f", 1), (None, None, None)]),), ((None, "g", None, None, None, None, None),), ((None,) * 7,)]
    out = chat.format_records(spark.createDataFrame(rows, kind).coalesce(1)).select(chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert [[tuple(t) for t in r.t] for r in out] == [
        [("user", "a"), ("assistant", "b")], [("user", "c\n\nd"), ("assistant", "e")], [("user", "c"), ("assistant", "e")],
        [("user", "f"), ("", "")], [("user", "g"), ("assistant", "")], []]
    for strange in ((None, "a", None, "c", None, None, None), ("t", None, None, None, None, None, None)):
        with pytest.raises(Exception, match="no layout has the fields"):
            chat.format_records(spark.createDataFrame([(strange,)], kind)).collect()
